"""Places of rows within their groups, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.staging import staged


def numbered(df: DataFrame, groups: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``df`` with ``place``: where each row stands in its group by ``order``, from 0.

    Rows are dealt to tasks by ranges of group and order, so a large group is
    counted piece by piece; each piece then starts where the earlier ones end.
    At most one group crosses from one piece to the next, so what is broadcast
    has no more rows than there are pieces. Columns in ``groups`` hold no nulls.
    Rows that are equal in all columns of ``order`` follow each other in any order.
    """
    by = [*groups, *order]
    dealt = df.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("__at", F.monotonically_increasing_id())
    dealt = staged(dealt, "dealt").withColumn("__piece", F.shiftright("__at", 33))
    counts = dealt.groupBy(*groups, "__piece").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy(*groups).orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select(*groups, "__piece", F.sum("n").over(before).alias("__before")).filter("__before > 0")
    own = F.row_number().over(Window.partitionBy(*groups, "__piece").orderBy("__at")) - 1
    placed = dealt.withColumn("__own", own).join(F.broadcast(earlier), [*groups, "__piece"], "left")
    return placed.select(*df.columns, (F.col("__own") + F.coalesce("__before", F.lit(0))).alias("place"))
