import numpy as np
import pytest

from factorlab.llm.whitening import Spectrum, secular_update, whiten_vectors


@pytest.mark.parametrize("case", ["plain", "equal", "nearly equal", "all zero", "partly unchanged", "unchanged"])
@pytest.mark.parametrize("n", [1, 3, 40])
def test_a_rank_one_change_of_a_known_spectrum(case, n):
    random = np.random.default_rng(n)
    values, change = np.sort(random.random(n)) * 100, random.normal(size=n)
    if case == "equal":
        values[:] = 5
    elif case == "nearly equal":
        values = 5 + np.arange(n) * 1e-14
    elif case == "all zero":
        values[:] = 0
    elif case == "partly unchanged":
        change[::2] = 0
    elif case == "unchanged":
        change[:] = 0
    found, vectors = secular_update(values, change)
    np.testing.assert_allclose(vectors @ np.diag(found) @ vectors.T, np.diag(values) + np.outer(change, change), atol=1e-9)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(n), atol=1e-13)


def test_combined_spectra_are_those_of_all_vectors():
    x = np.random.default_rng(2).normal(size=(90, 6)) @ np.diag([9, 5, 3, 1, 1, 0]) + 100
    first, second = Spectrum.empty(6), Spectrum.empty(6)
    for row in x[:50]:
        first.add(row)
    for row in x[50:]:
        second.add(row)
    first.combine(second)
    scatter = (x - x.mean(axis=0)).T @ (x - x.mean(axis=0))
    np.testing.assert_allclose(first.vectors @ np.diag(first.values) @ first.vectors.T, scatter, atol=1e-6)
    np.testing.assert_allclose(first.mean, x.mean(axis=0))


def test_whitened_vectors_match_a_full_decomposition(spark):
    random = np.random.default_rng(4)
    vectors = random.normal(size=(500, 12)) @ random.normal(size=(12, 12))
    vectors[100:140] = vectors[3]
    odd = [(900, None), (901, [None] * 12), (902, [float("nan")] * 12), (903, [float("inf")] * 12)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd,
                                  "n long, component array<double>").repartition(20)
    got = whiten_vectors(table, "n", "component", 5).toPandas().sort_values(["key", "component"])
    x = np.floor(vectors * 64).astype(int) + 1_000_000
    away = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(away.T @ away / 500)
    values, axes = values[::-1][:5], axes[:, ::-1][:, :5]
    found = got["whitened"].to_numpy().reshape(500, 5)
    expected = away @ axes / np.sqrt(values)
    np.testing.assert_allclose(found * np.sign(found[0]), expected * np.sign(expected[0]), atol=1e-9)
    exact = [sum((500 * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0))) for row in x]
    assert got["deviation"].to_numpy().reshape(500, 5)[:, 0].tolist() == exact
    np.testing.assert_allclose(got["explained"][:5], values / np.trace(away.T @ away / 500), rtol=1e-12)
    assert got["identity_error"].max() < 1e-10 and set(got["n"]) == {500}


def test_odd_tables(spark):
    schema = "id long, v array<double>"
    assert whiten_vectors(spark.createDataFrame([], schema), "id", "v").count() == 0
    same = whiten_vectors(spark.createDataFrame([(1, [1.0, 2.0])] * 3 + [(2, [5.0])], schema), "id", "v").collect()
    assert len(same) == 7 and all(r["whitened"] is None and r["deviation"] == 0 for r in same)
    flat = whiten_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], schema), "id", "v").collect()
    assert sorted((r["key"], r["component"], r["whitened"] and abs(round(r["whitened"], 9))) for r in flat) == [
        (1, 1, 1.0), (1, 2, None), (2, 1, 1.0), (2, 2, None)]
