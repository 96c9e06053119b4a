"""Whitened vectors against numpy on all rows at once."""

import numpy as np
import pytest

from snapcast.llm.whitening import whiten
from snapcast.session import configure

SCHEMA = "id long, v array<long>, result string, weight string, key int"


def table(spark, vectors):
    return configure(spark).createDataFrame([(i, v, "clash", "w", 0) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


@pytest.mark.parametrize("by_copies", [True, False])
def test_whole_table(spark, by_copies):
    r = np.random.default_rng(2)
    x = r.integers(-50, 50, (60, 5)) @ r.integers(-3, 4, (5, 5)) + 1_000_000
    x = np.concatenate([x, np.repeat(x[:1], 40, 0)])  # one vector fills two fifths of the table
    odd = [None, [], [1, None, 3, 4, 5], [1, 2]]
    got = whiten(table(spark, [*x.tolist(), *odd]), "v", most=4, by_copies=by_copies).select("id", "weight", "result.*").toPandas()
    fit = x if by_copies else np.unique(x, axis=0)
    n, s = len(fit), fit.sum(0)
    e, c = np.linalg.eigh(np.cov(fit.T, bias=True))
    e, c = e[::-1], c[:, ::-1]
    assert sorted(got.id) == sorted(list(range(len(x))) * 4) and set(got.n) == {n} and set(got.weight) == {"w"}
    want = (x - s / n) @ c / np.sqrt(e)
    for k, part in got.sort_values("id").groupby("component"):
        w = part.whitened.to_numpy()
        assert np.allclose(w, want[:, k - 1] * np.sign(w @ want[:, k - 1]), atol=1e-9)
        assert np.allclose(part.explained, e[k - 1] / e.sum())
        assert part.deviation.tolist() == ((n * x - s) ** 2).sum(1).tolist()
    assert got.identity_error.max() < 1e-9


def test_without_variance_there_are_no_components(spark):
    for vectors in ([], [None], [[3, 4]] * 5):
        assert whiten(table(spark, vectors), "v").count() == 0
    flat = whiten(table(spark, [[1, 7], [2, 7], [4, 7]]), "v").select("result.*").collect()
    assert {r["component"] for r in flat} == {1}
