import math

import numpy as np
import pytest

from rateloom.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, index string, x int"  # other columns may have any name


def whiten(spark, vectors, **options):
    rows = [(i, v, "", i) for i, v in enumerate(vectors)]
    return whitening.components(whitening.whiten(spark.createDataFrame(rows, SCHEMA), **options)).collect()


def expected(vectors):
    x = np.floor(np.array(vectors, dtype=np.float32).astype(float) * 1024).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    return ((n * x - sums) ** 2).sum(axis=1), values / values.sum(), centred @ directions / np.sqrt(values)


@pytest.mark.parametrize("rows, block_values", [(5, 1 << 20), (600, 1 << 20), (97, 12)])
def test_equals_a_direct_computation(spark, monkeypatch, rows, block_values):
    monkeypatch.setattr(whitening, "BLOCK_VALUES", block_values)  # few or many blocks
    vectors = np.random.default_rng(rows).normal(size=(rows, 4)) * [1, 2, 3, 4]
    found = whiten(spark, vectors.tolist(), components=3)
    deviation, explained, whitened = expected(vectors)
    assert len(found) == 3 * rows
    signs = {}
    for r in found:
        want = whitened[r["vec_id"], r["component"] - 1]
        assert math.isclose(abs(r["whitened"]), abs(want), abs_tol=1e-9)
        signs.setdefault(r["component"], set()).add(np.sign(r["whitened"] * want))
        assert r["deviation"] == deviation[r["vec_id"]] and r["n"] == rows
        assert math.isclose(r["explained"], explained[r["component"] - 1], rel_tol=1e-9)
        assert r["identity_error"] < 1e-9
    assert all(len(s) == 1 for s in signs.values())


def test_incomplete_vectors_are_left_out_and_repeated_ones_count(spark):
    odd = [None, [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]
    found = whiten(spark, [*odd, [1.0, 0.0], [1.0, 0.0], [0.0, 1.0], [3.0]])
    assert {r["vec_id"] for r in found} == {4, 5, 6, 7}
    assert {r["n"] for r in found} == {4}
    assert [r["whitened"] for r in found if r["vec_id"] == 4] == [r["whitened"] for r in found if r["vec_id"] == 5]


def test_only_dimensions_that_vary_give_components(spark):
    found = whiten(spark, [[1.0, 5.0, 2.0], [2.0, 5.0, 4.0], [4.0, 5.0, 8.0]])
    assert {r["component"] for r in found} == {1}


def test_values_of_any_size(spark):
    found = whiten(spark, [[3e38], [-3e38], [0.0]])
    assert [r["deviation"] for r in found] == [None, None, 0]


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.0, 2.0], [1.0, 2.0]]])
def test_nothing_varies(spark, vectors):
    assert whiten(spark, vectors) == []
