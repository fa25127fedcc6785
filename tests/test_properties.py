"""Properties over generated trips: every row is accounted for, cleaning is
idempotent, and report counts add up to the clean count.

The trips are made up by Hypothesis for the test, including nulls, NaN,
zero and boundary values and exact repeats.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.operators import quality, reports
from strata.operators.derive import TYPED_COLUMNS

SCHEMA = (
    "trip_id bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "trip_distance double, fare_amount double, PULocationID int"
)

measure = st.one_of(
    st.none(),
    st.just(float("nan")),
    st.sampled_from([0.0, -1.0, 0.01, 99.99, 100.0, 499.99, 500.0, 999.0]),
    st.floats(min_value=-10, max_value=600, allow_nan=False).map(lambda x: round(x, 2)),
)
start = st.datetimes(min_value=dt.datetime(2024, 1, 1), max_value=dt.datetime(2024, 3, 31))
seconds = st.one_of(st.sampled_from([0, -60, 10800, 10799, 10801]), st.integers(min_value=-600, max_value=14000))


@st.composite
def trip(draw, trip_id):
    t0 = draw(start).replace(microsecond=draw(st.sampled_from([0, 900000])))
    t1 = t0 + dt.timedelta(seconds=draw(seconds))
    return (trip_id, t0, t1, draw(measure), draw(measure), draw(st.sampled_from([1, 2, 132, None])))


@st.composite
def trips(draw):
    rows = [draw(trip(i)) for i in range(draw(st.integers(min_value=0, max_value=25)))]
    repeats = draw(st.lists(st.sampled_from(rows), max_size=5)) if rows else []
    return rows + repeats


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=trips())
def test_accounting_idempotence_and_sums(spark, rows):
    raw = spark.createDataFrame(rows, SCHEMA)
    r = quality.reconcile(raw).first()
    assert r["raw_rows"] == len(rows)
    assert r["raw_rows"] == r["clean_rows"] + r["rejected_rows"] + r["duplicate_rows"] + r["unevaluable_rows"]

    clean = quality.clean_trips(raw)
    source = [c for c in clean.columns if c not in TYPED_COLUMNS]
    again = quality.clean_trips(clean.select(*source))
    assert sorted(map(repr, again.collect())) == sorted(map(repr, clean.collect()))
    assert clean.count() == r["clean_rows"]

    n = r["clean_rows"]
    for report in (reports.trips_by_hour(clean), reports.fare_by_distance(clean), reports.zone_counts(clean)):
        assert sum(x["total_trips"] for x in report.collect()) == n
    assert quality.rejected_trips(raw).count() == r["rejected_rows"]
