"""Validation, quarantine, de-duplication and row accounting.

Clean and rejected rows are each derived from the rules directly, never by
negating the other output: a row with a null measure passes no keep test and
breaks no rule, so it lands in neither table (it is "unevaluable").
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.rules import TRIP_RULES, Rule, first_violation, keep_condition
from strata.functions.time import instant
from strata.operators.derive import TYPED_COLUMNS, typed_trips
from strata.operators.sieve import sieve


def filter_valid(df: DataFrame, rules: Sequence[Rule] = TRIP_RULES) -> DataFrame:
    """Rows for which every rule's strict complement holds (null or NaN fails)."""
    return df.filter(keep_condition(rules))


def quarantine(df: DataFrame, rules: Sequence[Rule] = TRIP_RULES, label: str = "rejection_reason") -> DataFrame:
    """Rows breaking at least one rule, labelled with the first rule broken.

    Repeated rows are kept; nothing is de-duplicated here.
    """
    return df.withColumn(label, first_violation(rules)).filter(F.col(label).isNotNull())


def dedup_exact(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows equal in every column (or in ``subset``).

    Planned as a hash aggregate with map-side partial aggregation, so even a
    group of copies holding a large share of the table collapses inside each
    map task before the shuffle. NaN equals NaN and null equals null here.
    """
    return df.dropDuplicates(list(subset)) if subset else df.dropDuplicates()


def _source_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in TYPED_COLUMNS]


def merge_copies(df: DataFrame, origin: Sequence[str], key: str | None = None) -> DataFrame:
    """Rows equal in all columns but ``origin`` (or in ``key``) once each, with the origin of one of them.

    Origins, such as files, are few and long. The rows carry a number for theirs
    through the shuffle, and get it back from a broadcast table afterwards.
    """
    number = F.xxhash64(*origin).alias("__origin")
    known = df.groupBy(number).agg(F.min(F.struct(*origin)).alias("__names"))
    values = [c for c in df.columns if c not in origin]
    numbered = df.select(*values, number)
    if key:
        merged = numbered.groupBy(F.col(key).alias("__key")).agg(F.first(F.struct("*")).alias("__row")).select("__row.*")
    else:
        merged = numbered.groupBy(*values).agg(F.min("__origin").alias("__origin"))
    named = merged.join(F.broadcast(known), "__origin")
    return named.select(*[F.col(f"__names.{c}").alias(c) if c in origin else F.col(c) for c in df.columns])


def clean_trips(
    raw: DataFrame, rules: Sequence[Rule] = TRIP_RULES, key: str | None = None, origin: Sequence[str] = ()
) -> DataFrame:
    """The clean table: distinct rows passing every rule, with typed columns.

    Lineage columns, when present, pass through and take part in repeat
    detection. The typed columns are pure functions of the source columns,
    so rows are de-duplicated on the source columns alone and the typed
    columns re-derived after the shuffle, which keeps them out of the
    shuffled bytes.

    ``key`` names a column whose equal values mark full copies (a feed record
    id). De-duplicating on it gives the same rows, hashes one column instead
    of all of them, and lets Catalyst prune every column a downstream
    aggregate does not read out of the shuffle.

    ``origin`` names lineage columns that take no part in repeat detection: a
    trip that several files hold is then one clean trip.
    """
    source = _source_columns(raw)
    passing = typed_trips(raw).filter(keep_condition(rules)).select(*source)
    origin = [c for c in origin if c in source]
    return typed_trips(merge_copies(passing, origin, key) if origin else dedup_exact(passing, [key] if key else None))


def clean_trips_by_date(
    raw: DataFrame, rules: Sequence[Rule] = TRIP_RULES, origin: Sequence[str] = (), shared: str = "trip_id"
) -> DataFrame:
    """The rows of ``clean_trips``, each date gathered in few tasks, for a table split by date.

    Copies agree in ``shared`` (in a hash of the row, if there is no such column),
    so rows that are alone with their value need no search for repeats. They are
    shuffled once, to their date, before the typed columns are added.
    """
    source = _source_columns(raw)
    origin = [c for c in origin if c in source]
    same = F.col(shared) if shared in source else F.xxhash64(*[c for c in source if c not in origin])
    passing = typed_trips(raw).filter(keep_condition(rules)).select(*source, same.alias("__same"))
    repeated = passing.groupBy("__same").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1")
    alone, others = (rows.drop("__same") for rows in sieve(passing, repeated, "__same"))
    rows = alone.union(merge_copies(others, origin) if origin else dedup_exact(others))
    dated = rows.withColumn("pickup_date", F.to_date(instant("tpep_pickup_datetime"))).hint("rebalance", "pickup_date")
    return typed_trips(dated).select(*source, *TYPED_COLUMNS)


def rejected_trips(raw: DataFrame, rules: Sequence[Rule] = TRIP_RULES) -> DataFrame:
    """Every raw row breaking a rule, typed and labelled; repeats kept."""
    return quarantine(typed_trips(raw), rules)


def _identity(raw: DataFrame, key: str | None) -> Column:
    if key:
        return F.col(key)
    return F.struct(*[F.col(c) for c in _source_columns(raw)])


def retention_summary(raw: DataFrame, rules: Sequence[Rule] = TRIP_RULES, key: str | None = None) -> DataFrame:
    """raw_rows, clean_rows, rejected_rows and retained_pct in one pass.

    The distinct count of passing rows shuffles on the row identity (the
    full row, or ``key`` when equal keys mark copies) once; the plain counts
    ride along in the same aggregate.
    """
    from strata.functions.money import pct_half_up

    typed = typed_trips(raw)
    agg = typed.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct(F.when(keep_condition(rules), _identity(raw, key))).alias("clean_rows"),
        F.count_if(first_violation(rules).isNotNull()).alias("rejected_rows"),
    )
    return agg.select(
        "raw_rows",
        "clean_rows",
        "rejected_rows",
        pct_half_up("clean_rows", "raw_rows").alias("retained_pct"),
    )


def rejection_breakdown(rejected: DataFrame, label: str = "rejection_reason") -> DataFrame:
    """Rejected rows per reason, largest first, ties by reason."""
    counts = rejected.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    # One row per rule label: a bounded result, ordered in a single partition.
    return counts.repartition(1).sortWithinPartitions(F.col("count").desc(), F.col(label).asc())


def reconcile(raw: DataFrame, rules: Sequence[Rule] = TRIP_RULES, key: str | None = None) -> DataFrame:
    """Account for every raw row as clean, rejected, duplicate or unevaluable.

    raw_rows = clean_rows + rejected_rows + duplicate_rows + unevaluable_rows.
    One aggregate: a single distinct count over passing rows, plus
    conditional counts.
    """
    typed = typed_trips(raw)
    keep = F.coalesce(keep_condition(rules), F.lit(False))
    broken = first_violation(rules).isNotNull()
    agg = typed.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(broken).alias("rejected_rows"),
        F.count_distinct(F.when(keep, _identity(raw, key))).alias("clean_rows"),
        F.count_if(keep).alias("passing_rows"),
        F.count_if(~broken & ~keep).alias("unevaluable_rows"),
    )
    return agg.select(
        "raw_rows",
        "clean_rows",
        "rejected_rows",
        (F.col("passing_rows") - F.col("clean_rows")).alias("duplicate_rows"),
        "unevaluable_rows",
    )


def duplicate_groups(raw: DataFrame, key: str = "trip_id", key_marks_copies: bool = False) -> DataFrame:
    """Groups of two or more fully equal rows: the group's key and its copies.

    With ``key_marks_copies`` (equal keys are known to mean equal rows) the
    grouping hashes the key alone instead of every column.
    """
    group = [key] if key_marks_copies else raw.columns
    return (
        raw.groupBy(*group)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select(key, "copies")
    )


# Successive rule sets compared by the data-quality review: each version adds
# or changes one condition of the previous one.
RULE_VERSIONS: Mapping[str, tuple[Rule, ...]] = {
    "v1": (
        Rule("fare_amount", "<=", 0),
        Rule("trip_distance", "<=", 0),
        Rule("trip_duration_min", "<=", 0),
        Rule("trip_duration_min", ">=", 180),
    ),
    "v2": (
        Rule("fare_amount", "<=", 0),
        Rule("trip_distance", "<=", 0),
        Rule("trip_distance", ">=", 100),
        Rule("trip_duration_min", "<=", 0),
        Rule("trip_duration_min", ">=", 180),
    ),
    "v3": TRIP_RULES,
    "v4": (
        Rule("fare_amount", "<=", 1),
        Rule("fare_amount", ">=", 500),
        Rule("trip_distance", "<=", 0),
        Rule("trip_distance", ">=", 100),
        Rule("trip_duration_min", "<=", 0),
        Rule("trip_duration_min", ">=", 180),
    ),
}


def rule_impact(
    raw: DataFrame, versions: Mapping[str, Sequence[Rule]] = RULE_VERSIONS, key: str | None = None
) -> DataFrame:
    """Per rule-set version: rows kept, rows lost since the previous version,
    distinct whole-mile distance buckets and the largest kept fare.

    Raw rows are de-duplicated once; every version is then evaluated in the
    same scan as a conditional aggregate. Buckets are counted in two levels
    (per bucket, then overall) so no distinct aggregate is expanded per version.
    """
    names = list(versions)
    typed = typed_trips(dedup_exact(raw, [key] if key else None))
    flags = {v: F.coalesce(keep_condition(versions[v]), F.lit(False)) for v in names}
    per_bucket = typed.groupBy(F.floor("trip_distance").alias("bucket")).agg(
        *[F.count_if(flags[v]).alias(f"kept_{i}") for i, v in enumerate(names)],
        *[F.max(F.when(flags[v], F.col("fare_amount"))).alias(f"fare_{i}") for i, v in enumerate(names)],
    )
    wide = per_bucket.agg(
        *[F.coalesce(F.sum(f"kept_{i}"), F.lit(0)).cast("bigint").alias(f"kept_{i}") for i in range(len(names))],
        *[F.count_if(F.col(f"kept_{i}") > 0).alias(f"buckets_{i}") for i in range(len(names))],
        *[F.max(f"fare_{i}").alias(f"fare_{i}") for i in range(len(names))],
    )
    rows = []
    for i, v in enumerate(names):
        lost = F.lit(None).cast("bigint") if i == 0 else F.col(f"kept_{i - 1}") - F.col(f"kept_{i}")
        rows.append(
            F.struct(
                F.lit(v).alias("version"),
                F.col(f"kept_{i}").alias("rows_kept"),
                lost.alias("rows_lost"),
                F.col(f"buckets_{i}").alias("distance_buckets"),
                F.col(f"fare_{i}").alias("max_fare"),
            )
        )
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def flag_incomplete(clean: DataFrame) -> DataFrame:
    """Add never-null flags for doubtful secondary fields; no row is removed."""
    missing = F.col("passenger_count").isNull()
    zero = F.coalesce(F.col("passenger_count") == 0, F.lit(False))
    unknown_rate = F.coalesce(F.col("RatecodeID") == 99, F.lit(False))
    return clean.withColumns(
        {
            "passenger_count_missing": missing,
            "passenger_count_zero": zero,
            "ratecode_unknown": unknown_rate,
            "is_incomplete": missing | zero | unknown_rate,
        }
    )


# Charged components that add up to total_amount, in the feed's column order.
AMOUNT_COMPONENTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "Airport_fee",
)


def amount_mismatches(raw: DataFrame, by: Sequence[str] = ("VendorID", "payment_type")) -> DataFrame:
    """Per group: rows whose total can be checked, rows whose total differs
    from the sum of its components by more than a cent, and their percentage.

    Amounts are compared in whole cents; a missing component counts as zero,
    and a row with no total (or a NaN amount) is not checked.
    """
    from strata.functions.money import cents, pct_half_up

    parts = [F.coalesce(cents(c), F.lit(0)) for c in AMOUNT_COMPONENTS]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    has_nan = F.lit(False)
    for c in ("total_amount", *AMOUNT_COMPONENTS):
        has_nan = has_nan | F.coalesce(F.isnan(F.col(c)), F.lit(False))
    checkable = F.col("total_amount").isNotNull() & ~has_nan
    off = checkable & (F.abs(cents("total_amount") - total) > 1)
    out = raw.groupBy(*by).agg(F.count_if(checkable).alias("checked_rows"), F.count_if(off).alias("mismatched_rows"))
    return out.withColumn("mismatched_pct", pct_half_up("mismatched_rows", "checked_rows"))
