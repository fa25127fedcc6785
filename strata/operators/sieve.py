"""Finding the few rows whose key is in a set, without moving the others.

A join that looks for a few keys in a large table shuffles the whole table. Here
every key first sets one bit of a small broadcast table. Rows whose bit is not set
have none of the keys and stay where they are; only the others need the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words of 64 bits, which bound the broadcast table. With more keys than bits
# allow, more rows take part in the join; the result stays the same.
WORDS = 1 << 19


def _place(key: str) -> list[Column]:
    place = F.pmod(F.xxhash64(key), F.lit(64 * WORDS))
    return [F.shiftright(place, 6).alias("__word"), (place % 64).cast("int").alias("__bit")]


def sieve(df: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` whose ``key`` is surely not in ``keys``, and all others.

    The others hold every row with one of the keys, and some without.
    """
    words = keys.select(*_place(key)).groupBy("__word").agg(F.expr("bit_or(shiftleft(1L, __bit))").alias("__bits"))
    marked = df.select("*", *_place(key)).join(F.broadcast(words), "__word", "left")
    found = F.coalesce(F.getbit("__bits", "__bit") == 1, F.lit(False))
    return marked.filter(~found).select(*df.columns), marked.filter(found).select(*df.columns)
