import numpy as np
import pytest

from ledgerlake.llm import whitening


@pytest.mark.parametrize("dim", [1, 2, 7, 40])
def test_spectrum_grows_and_joins_like_the_whole(dim):
    rng = np.random.default_rng(dim)
    vectors = np.floor(rng.standard_normal((300, dim)) @ rng.standard_normal((dim, dim)) * 20).astype(np.int64) + 10 ** 6
    vectors[3], vectors[50:60], vectors[:, 0] = vectors[4], vectors[7], 10 ** 6  # ties and a dimension without variance
    parts = [whitening.Spectrum.empty(dim) for _ in range(3)]
    for n, vector in enumerate(vectors):
        parts[n % 2].add(vector)
    parts[0].join(parts[1])
    parts[0].join(parts[2])
    centred = vectors - vectors.mean(axis=0)
    scatter = centred.T @ centred
    got = parts[0]
    assert got.count == 300 and (got.sums == vectors.sum(axis=0)).all()
    size = max(np.abs(scatter).max(), 1.0)
    assert np.abs(got.basis * got.values @ got.basis.T - scatter).max() < 1e-11 * size
    assert np.abs(got.basis.T @ got.basis - np.eye(dim)).max() < 1e-11


def test_whitened_vectors_equal_a_direct_decomposition(spark, monkeypatch):
    monkeypatch.setattr(whitening, "VECTORS_PER_TASK", 7)  # many tasks, two rounds of joining
    rng = np.random.default_rng(5)
    values = rng.standard_normal((150, 6)) * [3, 2, 1.5, 1, 0.5, 0.2]
    rows = [(n, [float(x) for x in v], "x") for n, v in enumerate(values)]
    rows += [(900, rows[0][1], "copy"), (901, None, "x"), (902, [], "x"), (903, [float("nan")] * 6, "x"),
             (904, [None, *rows[1][1][1:]], "x"), (905, [1.0, 2.0], "short"), (906, [1e300] * 6, "x"), (None, rows[2][1], "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whole string")
    got = whitening.whiten_vectors(df, components=4).toPandas()

    whole = np.floor(64 * values).astype(np.int64) + 10 ** 6
    n, sums = len(whole), whole.sum(axis=0)
    centred = (n * whole - sums) / n
    values_, vectors = np.linalg.eigh(centred.T @ centred / n)
    expected = (centred @ vectors / np.sqrt(values_))[:, ::-1][:, :4]
    assert set(got["vec_id"].dropna()) == {*range(150), 900} and got["vec_id"].isna().sum() == 4
    known = got[got["vec_id"] < 150]
    table = known.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(table * np.sign((table * expected).sum(axis=0)) - expected).max() < 1e-10
    assert (known[known["component"] == 1].sort_values("vec_id")["deviation"] == ((n * whole - sums) ** 2).sum(axis=1)).all()
    assert np.allclose(known["explained"][:4], values_[::-1][:4] / values_.sum())
    assert got["identity_error"].max() < 1e-10 and set(got["n"]) == {150}


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None)]])
def test_tables_without_variance_give_no_rows(spark, rows):
    assert whitening.whiten_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).count() == 0
