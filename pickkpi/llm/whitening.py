"""Whitening of embeddings by their exact covariance.

Vectors are taken in steps of a 256th, as whole numbers. Only variances are
ever summed: of every dimension, and of the sum of every two dimensions. As
``var(a + b) = var(a) + var(b) + 2 cov(a, b)``, they give all covariances, and
as all sums are whole numbers, nothing is lost to rounding at any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickkpi.llm.storage import stored

#: Steps that a unit is divided into.
STEPS = 256
#: Vectors whose squares are summed at a time.
ROWS = 1024


def whole_steps(vector: Column) -> Column:
    """The vector in whole steps, rounded down; null if it is null or holds a null or non-finite entry."""
    def usable(c: Column) -> Column:
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))

    return F.when(F.forall(vector, usable), F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)))


@dataclass(frozen=True)
class Whitening:
    """What whitening needs of the vectors it was fitted on.

    ``n`` distinct vectors with the sums ``sums``; ``variances`` are the
    eigenvalues of their covariance, largest first, and the columns of
    ``axes`` the eigenvectors.
    """

    n: int
    sums: tuple[int, ...]
    variances: np.ndarray
    axes: np.ndarray

    def explained(self, component: int) -> float | None:
        """The share of all variance that lies along a component, numbered from 0."""
        total = self.variances.sum()
        return float(self.variances[component] / total) if total > 0 else None


def exact(values: np.ndarray, bound: int) -> np.ndarray:
    """The whole numbers as machine words if results up to ``bound`` fit them, else as Python's own."""
    return values.astype(np.int64 if bound < 1 << 62 else object)


def fit(distinct: DataFrame) -> Whitening:
    """Fit to distinct vectors, held in column ``x`` as ``whole_steps`` gives them; they are read four times.

    If vectors differ in length, the length that most of them have counts (the
    greater of two as frequent), and others are left out.
    """
    sizes = distinct.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if sizes is None or not sizes["d"]:
        return Whitening(0, (), np.zeros(0), np.zeros((0, 0)))
    d, n = sizes["d"], sizes["count"]
    distinct = distinct.where(F.size("x") == d)
    # As many sums as the vectors have dimensions.
    by_dimension = distinct.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("s"))
    sums = [int(r["s"]) for r in by_dimension.orderBy("i").collect()]
    # Centred at the whole number next to the mean; what that leaves of it enters below, exactly.
    centre = [round(Decimal(s) / n) for s in sums]
    left = [s - n * c for s, c in zip(sums, centre)]
    first, second = np.triu_indices(d)

    def squares(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals, rows = np.zeros((d, d), object), 0
        for df in frames:
            for at in range(0, len(df), ROWS):
                x = np.stack(df["x"].iloc[at : at + ROWS]).astype(object if max(map(abs, centre)) >> 61 else np.int64) - np.array(centre)
                x = exact(x, len(x) * (2 * int(np.abs(x).max())) ** 2)
                rows += len(x)
                for i in range(d):
                    pair = x[:, i:] + x[:, [i]]
                    pair[:, 0] = x[:, i]
                    totals[i, i:] += (pair * pair).sum(axis=0).astype(object)
        if rows:
            yield pd.DataFrame({"i": first, "j": second, "q": [Decimal(q) for q in totals[first, second]]})

    summed = distinct.mapInPandas(squares, "i int, j int, q decimal(38,0)").groupBy("i", "j").agg(F.sum("q").alias("q")).collect()
    q = {(r["i"], r["j"]): int(r["q"]) for r in summed}
    covariance = np.zeros((d, d))
    for i, j in zip(first.tolist(), second.tolist()):
        twice = 2 * q[i, i] if i == j else q[i, j] - q[i, i] - q[j, j]
        # Python divides whole numbers of any size with one rounding.
        covariance[i, j] = covariance[j, i] = (n * twice - 2 * left[i] * left[j]) / (2 * n * n)
    variances, axes = np.linalg.eigh(covariance)
    return Whitening(n, tuple(sums), np.maximum(variances[::-1], 0), axes[:, ::-1])


def whitened(steps: Column, model: Whitening, components: int) -> Column:
    """A vector's place along the first components, each with variance 1 over the fitted vectors.

    Returns a struct: ``deviation``, the exact sum over dimensions of
    ``(n * x - sum) ** 2``, and ``whitened``, one value a component. A component
    without variance has null there. Null where the vector is null or has
    another length than the fitted ones.
    """
    d, n, sums = len(model.sums), model.n, np.array(model.sums, object)
    k = min(components, d)
    flat = model.variances[:k] <= d * np.finfo(float).eps * model.variances[:1].sum()
    scaled = model.axes[:, :k] / np.sqrt(np.where(flat, 1, model.variances[:k]))

    @F.pandas_udf("deviation decimal(38,0), whitened array<double>")
    def place(vectors: pd.Series) -> pd.DataFrame:
        fits = np.flatnonzero(vectors.map(lambda x: x is not None and len(x) == d and d > 0).to_numpy(bool))
        out = pd.DataFrame({"deviation": [None] * len(vectors), "whitened": [None] * len(vectors)}, dtype=object)
        if len(fits):
            x = np.stack(vectors.iloc[fits])
            largest = n * int(np.abs(x.astype(object)).max()) + max(map(abs, model.sums))
            apart = exact(x, d * largest**2) * n - exact(sums, d * largest**2)
            places = (apart / n).astype(float) @ scaled
            deviations = (apart * apart).sum(axis=1)
            for at, deviation, values in zip(fits.tolist(), deviations.tolist(), places.tolist()):
                out.iat[at, 0] = Decimal(deviation)
                out.iat[at, 1] = [None if none else v for none, v in zip(flat, values)]
        return out

    return place(steps)


def identity_error(places: DataFrame, components: int, column: str = "whitened") -> float | None:
    """How far the covariance of whitened vectors is from the identity: the largest difference of an entry.

    Components without variance are left out; null if no other is there.
    """
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    at = [F.get(F.col(column), F.lit(i)) for i in range(components)]
    found = places.agg(*[F.covar_pop(at[i], at[j]).alias(f"{i}_{j}") for i, j in pairs]).first()
    return max((abs(v - (i == j)) for (i, j), v in zip(pairs, found) if v is not None), default=None)


def whitened_vectors(vectors: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row for each usable vector and component: fit on all distinct vectors, and place every vector.

    Returns ``id_col``, component (from 1), n (distinct vectors), deviation and
    whitened as in ``whitened``, explained (the component's share of all
    variance) and identity_error. Vectors that are null, hold null or
    non-finite entries, or have another length than most, are left out.
    """
    steps = vectors.select(F.col(id_col).alias("key"), whole_steps(F.col(vector_col)).alias("x")).where("x IS NOT NULL")
    distinct = stored(steps.select("x").distinct(), "vectors")
    model = fit(distinct)
    k = min(components, len(model.sums))
    place = whitened(F.col("x"), model, components)
    error = identity_error(distinct.select(place["whitened"].alias("whitened")), k) if k else None
    explained = F.array(*[F.lit(model.explained(i)).cast("double") for i in range(k)]).cast("array<double>")
    return steps.select("key", place.alias("w")).select("key", "w.deviation", F.posexplode("w.whitened").alias("i", "whitened")).select(
        F.col("key").alias(id_col), (F.col("i") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        "whitened", F.get(explained, F.col("i")).alias("explained"), F.lit(error).cast("double").alias("identity_error"),
    )
