"""What orders share: containers, so that they leave together, and articles, which are best stored together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickkpi.session import checkpoint_root

#: Articles of one order that meet in one group; pairs of larger orders are dealt over several.
BASKET_PART = 1000


def linked_groups(links: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """The least member, ``root``, of the group that every linked ``node`` belongs to.

    ``links`` has the columns ``a`` and ``b``; links of different ``keys`` stay
    apart. Every pass hangs what is linked to a node on the least node near it,
    first the greater neighbours and then the lesser ones. That keeps the links
    as few as they were, and ends when each node hangs on its root. Even a long
    chain takes few passes. Each pass is checkpointed, so none is repeated if an
    executor is lost.
    """
    checkpoint_root(links.sparkSession)
    keys = list(keys)
    links = links.select(*keys, "a", "b").where("a <> b").distinct().checkpoint(eager=True)
    before = None
    while True:
        both = links.unionByName(links.select(*keys, F.col("a").alias("b"), F.col("b").alias("a")))
        links = _hang(both, keys, "b > a")
        down = links.select(*keys, F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        links = _hang(down, keys, "true").checkpoint(eager=True)
        after = links.agg(F.count("*"), F.sum(F.xxhash64(*keys, "a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return links.select(*keys, F.col("a").alias("node"), F.col("b").alias("root"))
        before = after


def _hang(links: DataFrame, keys: list[str], which: str) -> DataFrame:
    """Link each ``b`` that meets the condition, and ``a`` itself, to the least node among ``a`` and its neighbours."""
    least = links.groupBy(*keys, "a").agg(F.min("b").alias("_b")).select(*keys, "a", F.least("a", "_b").alias("_least"))
    near = links.where(which).join(least, [*keys, "a"]).select(*keys, F.col("b").alias("a"), F.col("_least").alias("b"))
    own = least.select(*keys, "a", F.col("_least").alias("b"))
    return near.unionByName(own).where("a <> b").distinct()


def dispatch_groups(lines: DataFrame) -> DataFrame:
    """The orders of each day that can only leave together, as containers hold lines of several of them.

    ``group_id`` is the least order of the group. Every container links its
    orders to the least of them, so one shared by very many orders makes no
    more links than it has orders. An empty container links nothing, and an
    order that shares none is a group of its own.
    """
    checkpoint_root(lines.sparkSession)
    day = "pick_date"
    used = lines.where("order_id <> ''").select(day, "order_id", "container_id").distinct().checkpoint(eager=True)
    containers = used.where("container_id <> ''").groupBy(day, "container_id").agg(F.min("order_id").alias("first_order"))
    links = used.join(containers, [day, "container_id"]).select(day, F.col("order_id").alias("a"), F.col("first_order").alias("b"))
    roots = linked_groups(links, (day,)).withColumnRenamed("node", "order_id")
    orders = used.select(day, "order_id").distinct().join(roots, [day, "order_id"], "left").select(
        day, "order_id", F.coalesce("root", "order_id").alias("group_id"))
    sizes = orders.groupBy(day, "group_id").agg(F.count("*").alias("group_orders"))
    held = containers.withColumnRenamed("first_order", "order_id").join(orders, [day, "order_id"]).groupBy(day, "group_id").agg(
        F.count("*").alias("group_containers"))
    groups = sizes.join(held, [day, "group_id"], "left").select(
        day, "group_id", "group_orders", F.coalesce("group_containers", F.lit(0).cast("long")).alias("group_containers"))
    return orders.join(groups, [day, "group_id"]).select(day, "order_id", "group_id", "group_orders", "group_containers")


def articles_ordered_together(lines: DataFrame, min_orders: int = 2, basket_part: int = BASKET_PART) -> DataFrame:
    """Pairs of articles that at least ``min_orders`` orders hold both of, and how much more often than by chance.

    ``lift`` compares the shared orders with what the two articles' own orders
    would give if they were independent. Articles in fewer orders can't be part
    of a pair and go first. A large order's articles are dealt into parts, and
    every two parts meet in a group of their own, so no task gets a whole order.
    """
    checkpoint_root(lines.sparkSession)
    baskets = lines.where("order_id <> ''").select("order_id", "article_id").distinct().checkpoint(eager=True)
    all_orders = baskets.agg(F.count_distinct("order_id")).first()[0]
    articles = baskets.where("article_id <> ''").groupBy("article_id").agg(F.count("*").alias("orders"))
    articles = articles.where(F.col("orders") >= min_orders).checkpoint(eager=True)
    frequent = baskets.join(articles.select("article_id"), "article_id")
    sizes = frequent.groupBy("order_id").agg(F.ceil(F.count("*") / basket_part).cast("int").alias("parts"), F.count("*").alias("n"))
    part = F.pmod(F.xxhash64("article_id"), F.col("parts")).cast("int")
    dealt = frequent.join(sizes.where("n > 1"), "order_id").select("order_id", "article_id", part.alias("part"), "parts").select(
        "order_id", "article_id", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    dealt = dealt.select("order_id", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "article_id")
    first, second = (dealt.withColumnsRenamed({"article_id": f"article_{s}", "part": f"part_{s}"}) for s in "ab")
    # Two articles of one part also meet where that part meets others, but count only among themselves.
    meet = (F.col("article_a") < F.col("article_b")) & ((F.col("low") == F.col("high")) | (F.col("part_a") != F.col("part_b")))
    pairs = first.join(second, ["order_id", "low", "high"]).where(meet).groupBy("article_a", "article_b").agg(F.count("*").alias("shared_orders"))
    pairs = pairs.where(F.col("shared_orders") >= min_orders)
    for s in "ab":
        pairs = pairs.join(articles.select(F.col("article_id").alias(f"article_{s}"), F.col("orders").alias(f"orders_{s}")), f"article_{s}")
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select("article_a", "article_b", "shared_orders", "orders_a", "orders_b",
                        (F.col("shared_orders").cast("double") * F.lit(all_orders) / chance).alias("lift"))
