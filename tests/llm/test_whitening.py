"""Whitened embeddings against a plain eigendecomposition, also for vectors that can't take part."""

import numpy as np
import pytest

from paisaline.llm import jobs, spectral, whitening

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id bigint, embedding array<float>, id string, whitened int"


@pytest.fixture(scope="module")
def odd_vectors():
    chance = np.random.default_rng(3)
    mixed = chance.standard_normal((300, 6)) @ chance.standard_normal((6, 7)) * [1, 1, 1, 1, 1, 1, 0] + 5
    rows = [(n, [float(np.float32(c)) for c in vector], "x", n) for n, vector in enumerate(mixed)]
    useless = [None, [], [1.0] * 6 + [None], [1.0] * 6 + [NAN], [-INF] + [1.0] * 6, [1.0, 2.0], [1e30] * 7]
    return [*rows, *((1000 + n, vector, None, None) for n, vector in enumerate(useless)), rows[5], (None, rows[7][1], "", 0)]


def expected(rows):
    """Whitened values by the definition, with numpy's own eigenvectors."""
    used = [(row[0], row[1]) for row in rows if row[1] and len(row[1]) == 7 and all(
        c is not None and abs(c) < 2**40 for c in row[1])]
    whole = np.floor(64 * np.array([vector for _, vector in used])).astype(int) + 1000000
    mean = whole.sum(axis=0) / len(whole)
    variances, directions = np.linalg.eigh(np.cov(whole.T, bias=True))
    order = np.argsort(-variances)[: (variances > 1e-9).sum()]
    deviation = [sum((len(whole) * int(x) - int(s)) ** 2 for x, s in zip(v, whole.sum(axis=0), strict=True)) for v in whole]
    return ([key for key, _ in used], deviation, (whole - mean) @ directions[:, order] / np.sqrt(variances[order]),
            variances[order] / variances.sum())


def test_whitening_equals_its_definition(spark, odd_vectors):
    vectors = spark.createDataFrame(odd_vectors, SCHEMA).repartition(5)
    model = whitening.fit(vectors)
    found = sorted(whitening.whiten(vectors, model).collect(), key=lambda row: (row["id"] is None, row["id"]))
    ids, deviation, whitened, explained = expected(sorted(odd_vectors, key=lambda row: (row[0] is None, row[0])))
    assert [row["id"] for row in found] == ids and [row["deviation"] for row in found] == deviation
    values = np.array([row["whitened"] for row in found])
    assert values.shape == whitened.shape == (302, 6)
    assert np.allclose(values * np.sign(values[0] * whitened[0]), whitened, atol=1e-9)
    assert np.allclose(model.explained, explained, rtol=1e-9) and model.identity_error < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None, "", 1)], [(1, [0.5, 1.0], "", 1)] * 3])
def test_nothing_varies(spark, rows):
    vectors = spark.createDataFrame(rows, SCHEMA)
    model = whitening.fit(vectors)
    assert model.explained == [] and model.identity_error is None
    assert [row["whitened"] for row in whitening.whiten(vectors, model).collect()] == [[]] * model.rows


def test_rows_of_the_job(spark, tmp_path, odd_vectors):
    spark.createDataFrame(odd_vectors, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = jobs.whitened_components(spark, str(tmp_path)).collect()
    assert len(rows) == 302 * 6 and {row["component"] for row in rows} == set(range(1, 7))
    assert {row["n"] for row in rows} == {302} and len({row["explained"] for row in rows}) == 6


@pytest.mark.parametrize("matrix", [
    np.eye(5), np.ones((4, 4)), np.diag([1.0, 1, 1, 2, 2, 3]), np.array([[1, 1e-9], [1e-9, 1]]), np.diag(10.0 ** -np.arange(9)),
    np.cov(np.random.default_rng(5).standard_normal((20, 64)).T)], ids=["same", "rank one", "repeated", "close", "wide", "flat"])
def test_components_solve_the_eigenproblem(matrix):
    values, vectors = spectral.leading_components(matrix, 8)
    plain = np.linalg.eigvalsh(matrix)[::-1][: len(values)]
    assert np.allclose(values, plain, rtol=1e-7, atol=1e-15)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13)
