"""The Merkle manifest against a tree built node by node."""

import hashlib

import pytest
from pyspark.sql import functions as F

from strata.llm import manifest
from strata.session import shared_root


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def top_of(nodes, fanout):
    while len(nodes) > 1:
        nodes = [sha(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0]


def built(spark, rows):
    shared_root(spark)
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string, root string, place int, node string")
    return df.withColumn("leaf", manifest.leaf_hash(F.col("doc_id"), F.col("text")))


# Made-up rows: null and empty groups, one group deeper than a single pass, a null id, repeated rows, clashing columns.
ROWS = (
    [(i, "a", f"text {i}", "clash", 7, "clash") for i in range(1500)]
    + [(3, None, None, None, None, None), (None, None, "x", "", 0, ""), (4, "", "", None, 1, None)]
    + [(5, "é", "same", None, 1, None)] * 3
)


@pytest.mark.parametrize("fanout", [2, 3])
def test_root_and_proofs_match_a_plain_tree(spark, fanout):
    rows = built(spark, ROWS)
    found = manifest.merkle_manifest(rows, fanout=fanout)
    folded = manifest.folded(F.col("leaf"), F.col("path"))
    got = found.select("doc_id", "lang", "leaf", "subroot", "root", "place", "node", folded.alias("folded")).collect()
    groups = {}
    for r in rows.collect():
        groups.setdefault(r.lang, []).append((r.doc_id is not None, r.doc_id or 0, r.leaf))
    subroots = {k: top_of([leaf for *_, leaf in sorted(v)], fanout) for k, v in groups.items()}
    order = sorted(subroots, key=lambda k: (k is not None, (k or "").encode()))
    root = top_of([subroots[k] for k in order], fanout)
    assert len(got) == len(ROWS)
    assert all(r.subroot == subroots[r.lang] and r.root == r.folded == root for r in got)
    assert {(r.place, r.node) for r in got if r.lang == "a"} == {(7, "clash")}


def test_changed_row_does_not_verify(spark):
    found = manifest.merkle_manifest(built(spark, ROWS[:5]))
    other = manifest.leaf_hash(F.col("doc_id"), F.concat("text", F.lit("!")))
    assert found.filter(manifest.folded(other, F.col("path")) == F.col("root")).isEmpty()


def test_values_that_only_differ_in_where_one_ends_have_other_hashes(spark):
    pairs = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("abc", None), (None, "abc"), ("abc", "")], "a string, b string")
    assert pairs.select(manifest.leaf_hash(F.col("a"), F.col("b")).alias("h")).distinct().count() == 5


def test_no_rows_give_no_rows(spark):
    assert manifest.merkle_manifest(built(spark, [])).isEmpty()
