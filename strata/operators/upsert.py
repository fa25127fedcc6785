"""Merging revisions into a keyed table.

Spark's Parquet tables have no ``MERGE INTO``, so a merge is expressed as a
left-anti join (target rows whose key has no revision) united with the
accepted revisions. The revision keys are the hash side of the join. A
target bucketed on the key is read in place; of any other, only the rows that may
have a revision are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.rules import TRIP_RULES, Rule, keep_condition
from strata.operators.derive import TYPED_COLUMNS, typed_trips
from strata.operators.sieve import sieve


def latest_by_key(
    updates: DataFrame,
    key: str = "trip_id",
    order: Sequence[str] = ("corrected_at", "correction_id"),
) -> DataFrame:
    """One row per key: the revision with the largest ``order`` tuple.

    A grouped ``max`` over a struct led by the ordering columns is a plain hash
    aggregate with partial aggregation, so a key with many revisions is
    reduced inside each map task.
    """
    rest = [c for c in updates.columns if c != key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("__best")
    return updates.groupBy(key).agg(best).select(key, *[F.col(f"__best.{c}").alias(c) for c in [*order, *rest]])


def revised_rows(latest: DataFrame, columns: Sequence[str], rules: Sequence[Rule] = TRIP_RULES) -> DataFrame:
    """Latest revisions shaped like clean rows: ``columns`` (source order), typed,
    keeping only those that pass the rules."""
    typed = typed_trips(latest.select(*columns))
    return typed.filter(keep_condition(rules))


def rows_with_key(target: DataFrame, keys: DataFrame, key: str = "trip_id") -> DataFrame:
    """Rows of ``target`` whose key is in ``keys``; only rows that may have one of them are shuffled."""
    return sieve(target, keys, key)[1].join(keys.hint("shuffle_hash"), key, "left_semi").select(*target.columns)


def replace_keys(target: DataFrame, keys: DataFrame, added: DataFrame, by: str, key: str = "trip_id") -> DataFrame:
    """``target`` with the rows of ``added`` instead of those whose key is in ``keys``.

    ``by`` is the column that splits the files of ``target``. Rows that surely
    stay are not moved, so they can be written as they are read. The others are
    gathered by ``by``; each replacement adds about one file per value.
    """
    stay, others = sieve(target, keys, key)
    kept = others.join(keys.hint("shuffle_hash"), key, "left_anti").select(*target.columns)
    return stay.union(kept.union(added.select(*target.columns)).hint("rebalance", by))


def merge_revisions(
    target: DataFrame,
    latest: DataFrame,
    key: str = "trip_id",
    rules: Sequence[Rule] = TRIP_RULES,
    by: str | None = None,
) -> DataFrame:
    """The target after the merge.

    Target rows whose key has no revision stay unchanged; each revised or new
    key contributes its latest revision if it passes the rules, and is absent
    otherwise. Applying the same revisions again gives the same table. For a
    target whose files are split by a column, ``by`` names it (see ``replace_keys``).
    """
    source = [c for c in target.columns if c not in TYPED_COLUMNS]
    keys = latest.select(key).distinct()
    if by:
        return replace_keys(target, keys, revised_rows(latest, source, rules), by, key)
    # Hash the (smaller) revised keys per partition and stream the target
    # through them: no sort of the large side, and no shuffle of it at all
    # when it is bucketed on the key with as many buckets as shuffle partitions.
    kept = target.join(keys.hint("shuffle_hash"), key, "left_anti")
    return kept.select(*target.columns).unionByName(revised_rows(latest, source, rules).select(*target.columns))


def revision_history(target: DataFrame, updates: DataFrame, key: str = "trip_id") -> DataFrame:
    """Every version of every row, numbered from 1, with the time it was valid.

    A row of ``target`` is its key's first version, valid since ever; repeats
    count once. Each update is a further one, from ``corrected_at`` up to but
    excluding the next version's. No rule applies and no value changes.
    """
    rest = [c for c in target.columns if c != key]
    landed = target.distinct().select(
        key, F.lit(None).cast("bigint").alias("correction_id"), F.lit(None).cast("timestamp_ntz").alias("valid_from"), *rest
    )
    versions = landed.union(updates.select(key, "correction_id", F.col("corrected_at").alias("valid_from"), *rest))
    order = Window.partitionBy(key).orderBy("valid_from", "correction_id")
    versions = versions.select(
        "*",
        F.row_number().over(order).alias("version"),
        F.lead("valid_from").over(order).alias("valid_to"),
    )
    # Every version but the first has a start, so only the last has no end.
    current = F.col("valid_to").isNull().alias("is_current")
    return versions.select(key, "version", "correction_id", "valid_from", "valid_to", current, *rest)


def change_summary(
    target: DataFrame,
    latest: DataFrame,
    key: str = "trip_id",
    rules: Sequence[Rule] = TRIP_RULES,
) -> DataFrame:
    """Count distinct keys per kind of change a merge would make; nothing is written.

    Actions: 'updated', 'unchanged', 'removed', 'inserted', 'ignored'. All
    five rows appear, with 0 where none.
    """
    source = [c for c in target.columns if c not in TYPED_COLUMNS]
    rest = [c for c in source if c != key]
    cur = target.select(F.col(key), F.struct(*[F.col(c) for c in rest]).alias("cur"))
    typed = typed_trips(latest.select(*source))
    rev = typed.select(
        F.col(key),
        F.struct(*[F.col(c) for c in rest]).alias("rev"),
        F.coalesce(keep_condition(rules), F.lit(False)).alias("passes"),
    )
    # Cut the target down to the revised keys first (a hash of the revision
    # keys, the target streamed through it), then join two small sides.
    touched = cur.join(latest.select(key).distinct().hint("shuffle_hash"), key, "left_semi")
    joined = rev.join(touched, key, "left")
    same = F.lit(True)
    for c in rest:
        same = same & F.col(f"rev.{c}").eqNullSafe(F.col(f"cur.{c}"))
    in_target = F.col("cur").isNotNull()
    action = (
        F.when(in_target & F.col("passes") & same, "unchanged")
        .when(in_target & F.col("passes"), "updated")
        .when(in_target, "removed")
        .when(F.col("passes"), "inserted")
        .otherwise("ignored")
    )
    per_action = joined.groupBy(action.alias("action")).agg(F.count_distinct(key).alias("trips"))
    names = ["updated", "unchanged", "removed", "inserted", "ignored"]
    wide = per_action.agg(*[F.sum(F.when(F.col("action") == n, F.col("trips"))).alias(n) for n in names])
    rows = [F.struct(F.lit(n).alias("action"), F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("trips")) for n in names]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
