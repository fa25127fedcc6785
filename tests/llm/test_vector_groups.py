"""Near-duplicate embeddings against all pairs."""

import numpy as np
import pytest

from strata.llm import vector_groups as forest
from strata.session import shared_root

SCHEMA = "vec_id long, embedding array<double>, component_id string"


def expected(rows):
    """Links and the smallest id of each group, from the cosines of all pairs."""
    ids, unit = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= forest.SIMILARITY
    group = ids.copy()
    while True:
        least = np.where(near, group, ids.max()).min(1)
        if (least == group).all():
            return {i: (n, g) for i, n, g in zip(ids.tolist(), (near.sum(1) - 1).tolist(), group.tolist())}
        group = least


def found(spark, rows):
    shared_root(spark)
    df = spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "clash") for i, v in rows], SCHEMA)
    return {r.vec_id: (r.n_links, r.component_id) for r in forest.vector_groups(df).collect()}


@pytest.fixture(scope="module")
def vectors():
    """Random vectors, some with close copies, exact ones among them."""
    draw = np.random.default_rng(1)
    base = draw.standard_normal((4000, 32))
    close = base[:400] + draw.standard_normal((400, 32)) * 0.15
    return list(enumerate(np.r_[base, close, base[:50], 3 * base[50:60]]))


def test_links_match_all_pairs(spark, vectors):
    want, got = expected(vectors), found(spark, vectors)
    assert all(got[i][0] <= want[i][0] for i in want)
    links = sum(n for n, _ in want.values())
    assert links > 800 and sum(n for n, _ in got.values()) >= 0.98 * links
    assert sum(got[i] != want[i] for i in want) <= 0.02 * links


def test_group_too_dense_to_split_is_compared_whole(spark):
    draw = np.random.default_rng(2)
    centre = draw.standard_normal(16)
    rows = list(enumerate(centre + draw.standard_normal((2 * forest.LEAF + 300, 16)) * 0.02))
    assert found(spark, rows) == expected(rows)


def test_odd_vectors_are_alone(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0, 0], [1, None], [1, nan], [1, inf], [1, 2, 3], [1, 2], [2, 4.01], [-1, -2], [1e300, 2e300]]
    got = found(spark, list(enumerate(odd, 10)))
    linked = {17: (2, 17), 18: (2, 17), 20: (2, 17)}
    assert got == {i: linked.get(i, (0, i)) for i in range(10, 10 + len(odd))}


def test_no_vectors_give_no_rows(spark):
    assert found(spark, []) == {}
