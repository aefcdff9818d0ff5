"""Whitening against a plain computation with fractions."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from pickkpi.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, n int"


def plain_fit(vectors):
    """Covariance of the distinct vectors in whole steps, in fractions until the end."""
    x = sorted({tuple(int(np.floor(256 * float(np.float32(c)))) for c in v) for v in vectors})
    n, d = len(x), len(x[0])
    mean = [Fraction(sum(v[i] for v in x), n) for i in range(d)]
    cov = [[float(sum((v[i] - mean[i]) * (v[j] - mean[j]) for v in x) / n) for j in range(d)] for i in range(d)]
    return x, mean, np.array(cov)


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_whitened_vectors_equal_a_plain_computation(spark, scale):
    rng = np.random.default_rng(3)
    vectors = ((rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 7) * scale).tolist()
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [None] * 6, [nan] + [1.0] * 5, [inf] + [1.0] * 5, [1.0, 2.0]]
    rows = [(i, v, "extra", i) for i, v in enumerate([*vectors, *vectors[:40], *odd])] + [(None, vectors[0], None, None)]
    got = whitening.whitened_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), components=4).toPandas()
    x, mean, cov = plain_fit(vectors)
    values, axes = np.linalg.eigh(cov)
    assert len(got) == 341 * 4 and set(got["n"]) == {len(x)} and got["identity_error"].max() < 1e-9
    assert got[got["vec_id"].isna()].shape[0] == 4
    for k, part in got.groupby("component"):
        part = part[part["vec_id"] < 300].sort_values("vec_id")
        steps = [[int(np.floor(256 * float(np.float32(c)))) for c in v] for v in vectors]
        want = np.array([[float(c - m) for c, m in zip(v, mean)] for v in steps]) @ axes[:, -k] / np.sqrt(values[-k])
        sign = np.sign(want[0] * part["whitened"].iloc[0])
        assert np.allclose(part["whitened"].to_numpy(float) * sign, want, atol=1e-9)
        assert np.isclose(part["explained"].iloc[0], values[-k] / values.sum(), rtol=1e-9)
        deviations = [sum((len(x) * c - len(x) * m) ** 2 for c, m in zip(v, mean)) for v in steps]
        assert [int(v) for v in part["deviation"]] == deviations


def test_vectors_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [2.0, 2.0])], "vec_id long, embedding array<float>")
    rows = whitening.whitened_vectors(same).orderBy("vec_id", "component").collect()
    assert [(r.component, r.whitened is None) for r in rows] == [(1, False), (2, True)] * 3 and rows[0].identity_error < 1e-12
    one = whitening.whitened_vectors(same.where("vec_id < 3")).collect()
    assert len(one) == 4 and all(r.whitened is None and r.explained is None and r.deviation == 0 for r in one)
    for none in (same.limit(0), same.withColumn("embedding", F.lit(None).cast("array<float>"))):
        assert whitening.whitened_vectors(none).count() == 0
