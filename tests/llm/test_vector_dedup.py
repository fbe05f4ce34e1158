"""Links between vectors against the cosines of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from eventmill.llm import vector_dedup
from eventmill.llm.vector_dedup import CoverTree, find_links, find_near_vectors

SCHEMA = "vec_id long, embedding array<double>, label int"


def clustered(rng, size, dim=8):
    """Vectors of length 1, some of them close together, some equal."""
    centres = rng.normal(size=(max(2, size // 12), dim))
    vectors = centres[rng.integers(len(centres), size=size)] + rng.normal(size=(size, dim)) * rng.choice([0, 0.05, 0.2, 1.5], size=(size, 1))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def components(near):
    root = np.arange(len(near))
    for _ in near:
        root = np.array([min(root[i], root[row].min(initial=len(near))) for i, row in enumerate(near)])
    return root


@pytest.mark.parametrize("cosine", [0.5, 0.93, 0.9999])
def test_trees_find_every_link(cosine):
    rng = np.random.default_rng(11)
    for sizes in [(1, 1), (60, 1), (150, 90)]:
        (one, rows), (other, others) = (CoverTree.build(clustered(rng, n)) for n in sizes)
        assert sorted(rows) == list(range(sizes[0])) and sorted(others) == list(range(sizes[1]))
        for first, second in ((one, None), (one, other)):
            near = first.vectors @ (second or first).vectors.T >= cosine
            if second is None:
                np.fill_diagonal(near, False)
            else:
                near = np.block([[np.zeros((sizes[0],) * 2, bool), near], [near.T, np.zeros((sizes[1],) * 2, bool)]])
            links = find_links(first, second, cosine)
            assert (links.counts() == near.sum(axis=1)).all()
            assert (links.groups() == components(near)).all()


def test_radii_cover_and_halve():
    tree, _ = CoverTree.build(clustered(np.random.default_rng(2), 300))
    for node, (start, end, radius, _, children) in enumerate(tree.nodes):
        inside = vector_dedup.distances(tree.vectors[int(start)][None], tree.vectors[int(start) : int(end)])
        assert inside.max() <= radius + vector_dedup.ROUNDING
        if children:
            below = tree.nodes[tree.below(node)]
            assert below[:, 2].max() < radius and below[0, 0] == start and (below[1:, 0] == below[:-1, 1]).all()


def test_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 40)  # several blocks for each label
    rng = np.random.default_rng(4)
    vectors = clustered(rng, 300)
    labels = rng.choice([1, 2, 9], p=[0.7, 0.2, 0.1], size=300)
    ids = rng.permutation(300) * 7 - 400
    rows = [(int(i), [float(x) * 3 for x in v], int(k)) for i, v, k in zip(ids, vectors, labels)]
    # These take no part: no label, no vector, zeros, a null or infinite value; then another length.
    odd = [[1.0] * 8, None, [0.0] * 8, [None] + [1.0] * 7, [float("inf")] + [1.0] * 7, [float("nan")] * 8, []]
    rows += [(9000 + i, v, None if i == 0 else 1) for i, v in enumerate(odd)] + [(9100, [2.0, 1.0], 1), (9101, [4.0, 2.0], 1)]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as row", "'x' as kind", "0 as blocks").repartition(4)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in find_near_vectors(table).collect()}
    near = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    root = components(near)
    smallest = {r: min(ids[root == r]) for r in set(root)}
    want = {i: (n, smallest[r], i == smallest[r]) for i, n, r in zip(ids, near.sum(axis=1), root)}
    want |= {9000 + i: (0, 9000 + i, True) for i in range(len(odd))} | {9100: (1, 9100, True), 9101: (1, 9100, False)}
    assert got == want


def test_repeated_ids_and_empty_tables(spark):
    rows = [(5, [1.0, 0.0], 1), (5, [1.0, 0.0], 1), (3, [0.0, 1.0], 1), (None, [1.0, 0.0], 1)]
    got = sorted(tuple(r) for r in find_near_vectors(spark.createDataFrame(rows, SCHEMA)).collect() if r.vec_id is not None)
    assert got == [(3, 0, 3, True), (5, 1, 5, True), (5, 1, 5, True)]
    assert find_near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
