from decimal import Decimal

import numpy as np
import pytest

from immolake.llm import whitening


@pytest.mark.parametrize("size", [1, 2, 5, 40])
@pytest.mark.parametrize("kind", ["any", "equal", "clusters", "low rank"])
def test_components_agree_with_a_full_decomposition(size, kind):
    rng = np.random.default_rng(size)
    a = rng.standard_normal((size, size))
    if kind == "equal":
        matrix = 3 * np.eye(size)
    elif kind == "clusters":
        q = np.linalg.qr(a)[0]
        matrix = q @ np.diag(np.r_[np.full(size - size // 2, 5.0), np.full(size // 2, 5 - 1e-9)]) @ q.T
    else:
        a = a[:, : max(1, size // 4)] if kind == "low rank" else a
        matrix = a @ a.T
    values, axes = whitening.leading_components((matrix + matrix.T) / 2, 8)
    expected = np.linalg.eigvalsh(matrix)[::-1][:8]
    rank = min(8, np.linalg.matrix_rank(matrix))
    assert len(values) == rank
    assert np.allclose(values, expected[:rank], rtol=1e-12, atol=1e-12 * expected[0])
    assert np.abs(matrix @ axes - axes * values).max() <= 1e-12 * expected[0]
    assert np.abs(axes.T @ axes - np.eye(rank)).max() <= 1e-12


def _whitened(spark, rows, components=3, kind="bigint"):
    df = spark.createDataFrame(rows, f"vec_id bigint, vector array<{kind}>, n string")
    return {r["vec_id"]: r for r in whitening.whiten(df, components).collect()}


def test_vectors_far_from_zero(spark):
    rng = np.random.default_rng(3)
    x = np.floor(rng.standard_normal((200, 6)) * [9, 7, 5, 3, 2, 1] * 100).astype(int) + 10 ** 9
    odd = [(900, None, ""), (901, [], ""), (902, [1, None, 3, 4, 5, 6], ""), (903, [1, 2], "")]
    found = _whitened(spark, [(i, v.tolist(), "clashes") for i, v in enumerate(x)] + odd)
    assert sorted(found) == list(range(200))
    exact = [sum((200 * int(c) - int(s)) ** 2 for c, s in zip(v, x.sum(axis=0))) for v in x]
    assert [found[i]["deviation"] for i in range(200)] == [Decimal(e) for e in exact]
    covariance = np.cov(x.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    expected = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    ours = np.array([found[i]["whitened"] for i in range(200)])
    assert np.allclose(np.abs(ours), np.abs(expected), atol=1e-6)
    assert np.allclose(found[0]["explained"], values[::-1][:3] / values.sum(), rtol=1e-9)
    assert found[0]["identity_error"] < 1e-9 and found[0]["n"] == 200


def test_sums_beyond_a_long_stay_exact(spark):
    found = _whitened(spark, [(0, [2 ** 61, 0], ""), (1, [2 ** 61, 2], ""), (2, [2 ** 61, 2], ""), (2, [2 ** 61, 2], "")], 2)
    assert {r["deviation"] for r in found.values()} == {Decimal(36), Decimal(4)}
    assert [len(r["whitened"]) for r in found.values()] == [1, 1, 1]


def test_fractions_and_tables_without_variance(spark):
    found = _whitened(spark, [(0, [0.5, float("nan")], ""), (1, [0.5, 1.0], ""), (2, [1.5, 1.0], "")], 2, "double")
    assert sorted(found) == [1, 2] and found[1]["deviation"] is None
    assert abs(found[1]["whitened"][0]) == pytest.approx(1)
    assert _whitened(spark, []) == {}
    assert _whitened(spark, [(1, [4, 4], ""), (2, [4, 4], "")]) == {}
