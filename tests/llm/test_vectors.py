"""Wavelet matrices, cover trees and chains against plain versions of the same work."""

from __future__ import annotations

import numpy as np
import pytest
from salelens.llm.vector_search import integer_vectors, top_matches
from salelens.llm.wavelet import WaveletMatrix


@pytest.mark.parametrize("size", [0, 1, 511, 512, 3000])
def test_wavelet_matrix(size):
    ids = np.random.default_rng(size).integers(0, 300, size).astype(np.uint16)
    stored = WaveletMatrix.from_bytes(WaveletMatrix.of(ids).to_bytes())
    assert stored.ids().tolist() == ids.tolist()
    for i in range(0, size, 97):
        token = int(ids[i])
        assert stored[i] == token and stored.count(token, i) == (ids[:i] == token).sum()
        assert stored.find(token, stored.count(token, i)) == i
    assert stored.count(70_000) == 0 and stored.find(299_000) == -1


def test_top_matches_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    values = np.round(rng.normal(0, 0.2, (1500, 8)), 1)
    values[700:900] = values[0]
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    rows += [(2000, None), (2001, []), (2002, [None] * 8), (2003, [float("nan")] * 8), (2004, [float("inf")] * 8), (2100, [1.0, 2.0])]
    vectors = integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    queries = vectors.where("vec_id % 100 = 0")
    got = sorted(map(tuple, top_matches(queries, vectors, 10).collect()))
    assert sorted(map(tuple, top_matches(queries, vectors, 10, query_block=5, data_block=400).collect())) == got
    whole = np.floor(1024 * values).astype(np.int64)
    expected = []
    for q in range(0, 1500, 100):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:10]
        expected += [(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)]
    assert got == expected
