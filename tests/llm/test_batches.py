"""Texts reach Python in batches of bounded size."""

from strata.llm.batches import ROWS_PER_STEP, map_batches


def test_spark_hands_over_no_more_rows_than_are_handled_together(spark):
    texts = spark.range(0, 3 * ROWS_PER_STEP, 1, 1).selectExpr("CAST(id AS string) AS text")
    # A part of a larger batch starts somewhere inside it.
    starts = map_batches(texts, "start bigint", lambda: lambda batch: {"start": [batch.column(0).offset] * batch.num_rows})
    assert [tuple(r) for r in starts.groupBy("start").count().collect()] == [(0, 3 * ROWS_PER_STEP)]
