"""The figures a run leaves, also when it fails."""

import os

import pytest

from strata.operators.validate import ValidationError
from strata.plans import batch, pipeline
from strata.session import fresh_dir
from strata.sources.figures import new_run, read_figures
from strata.sources.layers import Layers


def test_figures_of_a_failed_run_end_at_the_failure(spark, sf001):
    cfg = pipeline.PipelineConfig(
        landing=os.path.join(sf001, "trip_records.parquet"), zones=os.path.join(sf001, "zone_lookup.parquet"), zones_format="parquet",
        layers=Layers("figures_test", fresh_dir(spark, "figures-test")), check_zone_keys=True,
    )
    with pytest.raises(ValueError, match="150"):
        pipeline.run_pipeline(spark, cfg)
    found = {(r.stage, r.figure): (r.value, r.note) for r in read_figures(spark, cfg.layers.root, cfg.run).collect()}
    rows = batch.trips(spark, sf001).count()
    assert found["ingest", "rows_read"] == found["ingest", "rows_written"] == (rows, None)
    assert found["cleaning", "clean_rows"][0] > 0
    assert "150" in found["reporting", "failed"][1]
    assert not [stage for stage, _ in found if stage == "validation"]


def test_failed_check_states_expected_and_actual_counts(spark, sf001):
    layers = Layers("figures_check", fresh_dir(spark, "figures-check"))
    rows = pipeline.ingest_files(spark, os.path.join(sf001, "trip_records.parquet"), layers)
    run = new_run()
    with pytest.raises(ValidationError):
        pipeline.validate(spark, layers, {"trips_raw": rows + 1, "outliers": 0}, run)
    found = {r.figure: r.value for r in read_figures(spark, layers.root, run).collect()}
    assert found == {
        "tables_checked": 2, "tables_failed": 2, "trips_raw_expected": rows + 1, "trips_raw_actual": rows,
        "outliers_expected": 0, "outliers_actual": None, "failed": 1,
    }


def test_headline_figures(spark, sf001):
    found = {(r.stage, r.figure): r.value for r in batch.run_figures_report(spark, sf001).collect()}
    assert set(found) == {(s, f) for s, names in batch.HEADLINES.items() for f in names}
    assert found["validation", "tables_checked"] == 7 and found["validation", "tables_failed"] == 0
