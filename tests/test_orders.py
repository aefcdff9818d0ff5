"""Orders that leave together and articles ordered together, against plain searches over made-up orders."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from pickkpi.operators import orders

SCHEMA = "pick_date date, order_id string, container_id string"
DAY, NEXT = dt.date(2025, 3, 3), dt.date(2025, 3, 4)


def plain_groups(rows):
    """Walk from order to order through shared containers."""
    by_order, by_container = defaultdict(set), defaultdict(set)
    for day, order, container in rows:
        if order:
            by_order[day, order] |= {(day, container)} if container else set()
            if container:
                by_container[day, container].add((day, order))
    out = {}
    for start in by_order:
        if start in out:
            continue
        group, todo = {start}, [start]
        while todo:
            for container in by_order[todo.pop()]:
                new = by_container[container] - group
                group |= new
                todo += new
        held = set().union(*(by_order[o] for o in group))
        for o in group:
            out[o] = (min(name for _, name in group), len(group), len(held))
    return out


def made_up_orders():
    rng = random.Random(5)
    chain = [f"c{i:04}" for i in range(400)]
    rng.shuffle(chain)
    rows = [(DAY, o, f"k{i + end}") for i, o in enumerate(chain) for end in (0, 1)]
    rows += [(DAY, f"hot{i}", "shared") for i in range(3000)] + [(NEXT, f"hot{i}", f"own{i}") for i in range(50)]
    rows += [(NEXT, f"r{rng.randrange(300)}", f"t{rng.randrange(260)}") for _ in range(420)]
    rows += [(DAY, "alone", ""), (DAY, "alone too", ""), (DAY, "", "shared"), (DAY, "É", "z"), (DAY, "e", "z")]
    return rows + rows[:100]


def test_groups_equal_a_plain_search(spark):
    rows = made_up_orders()
    got = orders.dispatch_groups(spark.createDataFrame(rows, SCHEMA).repartition(6)).collect()
    found = {(r.pick_date, r.order_id): (r.group_id, r.group_orders, r.group_containers) for r in got}
    assert len(found) == len(got) and found == plain_groups(rows)
    assert orders.dispatch_groups(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("part", [7, 1000])
def test_pairs_equal_a_count_of_all(spark, part):
    rng = random.Random(6)
    baskets = {f"o{i}": {f"a{int(rng.paretovariate(0.7)) % 60}" for _ in range(rng.randint(1, 9))} for i in range(200)}
    baskets["huge"] = {f"a{i}" for i in range(150)}
    baskets["nothing"] = set()
    rows = [(o, a) for o, some in baskets.items() for a in [*some, *some, ""]] + [("", "a1"), ("", "a2")]
    got = orders.articles_ordered_together(spark.createDataFrame(rows, "order_id string, article_id string"), 3, part).collect()
    single = Counter(a for some in baskets.values() for a in some)
    pairs = Counter(p for some in baskets.values() for p in combinations(sorted(some), 2))
    want = {(a, b): (n, single[a], single[b], n * len(baskets) / (single[a] * single[b])) for (a, b), n in pairs.items() if n >= 3}
    found = {(r.article_a, r.article_b): (r.shared_orders, r.orders_a, r.orders_b, pytest.approx(r.lift)) for r in got}
    assert len(found) == len(got) and want == found and want
