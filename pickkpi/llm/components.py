"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickkpi.llm.storage import stored

#: Links that one task thins out, which bounds its memory.
TASK_LINKS = 20_000


def top(up: dict[int, int], node: int) -> int:
    """The node that stands for all that are joined with this one; ``up`` leads there."""
    while up[node] != node:
        up[node] = node = up[up[node]]
    return node


def _joining(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    up: dict[int, int] = {}
    for df in frames:
        kept = []
        for a, b in zip(df["a"].tolist(), df["b"].tolist(), strict=True):
            new = a not in up or b not in up
            top_a, top_b = top(up, up.setdefault(a, a)), top(up, up.setdefault(b, b))
            if new or top_a != top_b:
                up[top_a] = top_b
                kept.append((a, b))
        yield pd.DataFrame(kept, columns=["a", "b"], dtype="int64")


def thinned(links: DataFrame) -> DataFrame:
    """Links that join the same nodes, without most of those that only close a circle.

    The members of a large component may have as many links as they have pairs.
    Every task keeps fewer links than its links have nodes, and what the tasks
    keep is thinned again as long as that halves it.
    """
    links = stored(links.select("a", "b"), "links-found")
    n = links.count()
    while n > TASK_LINKS:
        links = stored(links.coalesce(math.ceil(n / TASK_LINKS)).mapInPandas(_joining, "a long, b long"), "links-thinned")
        before, n = n, links.count()
        if n > before / 2:
            break
    return links


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node`` and ``root``, its least node.

    ``links`` has the long columns ``a`` and ``b``. Every pass takes the least
    label among a node's neighbours and then follows the label's own label, so
    the passes grow with the logarithm of a component's width.
    """
    links = thinned(links)
    both = stored(links.union(links.select("b", "a")).distinct(), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("root"))
    labels = stored(labels, "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("root").alias("near"))
        step = labels.join(near, labels["node"] == near["a"]).select("node", "root", F.least("root", "near").alias("new"))
        up = step.select(F.col("node").alias("up"), F.col("new").alias("newer"))
        moved = stored(step.join(up, step["new"] == up["up"]).select("node", F.col("newer").alias("root"), (F.col("new") < F.col("root")).alias("moved")), "labels")
        labels = moved.select("node", "root")
        if moved.where("moved").isEmpty():
            return labels
