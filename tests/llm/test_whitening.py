import numpy as np
import pytest

from loadbay.llm.whitening import principal_components, whitened

SCHEMA = "vec_id long, embedding array<float>, component string"


@pytest.mark.parametrize("matrix", [
    np.diag([1.0, 2, 3]), np.eye(5), np.zeros((4, 4)), np.diag([0, 0, 1.0, 1, 5]), np.diag(10.0 ** -np.arange(12)), np.array([[2.0]]),
    np.cov(np.random.default_rng(1).standard_normal((40, 25))), np.cov(np.random.default_rng(2).standard_normal((40, 300))),
])
def test_components_are_eigenvectors(matrix):
    values, vectors = principal_components(matrix)
    scale = max(np.abs(matrix).max(), 1e-300)
    assert np.allclose(values / scale, np.linalg.eigvalsh(matrix)[::-1] / scale, atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(len(matrix)), atol=1e-13)
    assert np.allclose(matrix @ vectors / scale, vectors * values / scale, atol=1e-13)


def test_whitening_equals_a_direct_computation(spark):
    random = np.random.default_rng(3)
    vectors = (random.standard_normal((300, 6)) @ random.standard_normal((6, 6)) + 3).astype(np.float32)
    rows = [(i, v.tolist(), "extra") for i, v in enumerate(vectors)]
    # Repeated vectors don't change the fit; vectors with odd entries or another length are left out.
    rows += [(1000 + i, rows[0][1], "extra") for i in range(200)]
    rows += [(2000, None, ""), (2001, [1.0] * 5 + [None], ""), (2002, [float("nan")] * 6, ""), (2003, [float("inf")] * 6, ""), (2004, [], ""), (2005, [1.0], "")]
    found = whitened(spark.createDataFrame(rows, SCHEMA), most=4).toPandas().sort_values(["vec_id", "component"])
    assert sorted(found.vec_id.unique()) == [*range(300), *range(1000, 1200)] and len(found) == 500 * 4
    x = np.floor(64 * vectors.astype(np.float64)) + 1_000_000
    centred = np.vstack([x, np.repeat(x[:1], 200, axis=0)]) - x.mean(axis=0)
    values, basis = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = centred @ basis[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs(found.whitened.to_numpy().reshape(-1, 4)), np.abs(expected), atol=1e-9)
    assert np.allclose(found.explained.to_numpy()[:4], values[::-1][:4] / values.sum())
    whole = x.astype(np.int64)
    gaps = 300 * whole - whole.sum(axis=0)
    assert [int(d) for d in found.deviation[::4]][:300] == (gaps**2).sum(axis=1).tolist()
    assert found.identity_error.max() < 1e-9 and set(found.n) == {300}


def test_deviations_beyond_64_bits_are_exact(spark):
    rows = [(i, [float(i * 10**7)], "") for i in range(100)]
    found = {r.vec_id: int(r.deviation) for r in whitened(spark.createDataFrame(rows, SCHEMA)).collect()}
    x = [64 * i * 10**7 + 1_000_000 for i in range(100)]
    assert found == {i: (100 * v - sum(x)) ** 2 for i, v in enumerate(x)}


def test_no_vectors_and_no_variance_give_no_rows(spark):
    assert whitened(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitened(spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], SCHEMA)).count() == 0
