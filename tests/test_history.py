"""Price changes against a plain walk over each product's observations."""

import datetime as dt
import random
from itertools import groupby

from pricelake.operators import history


def test_changes_equal_plain_walk(spark):
    rng = random.Random(1)
    start = dt.datetime(2026, 3, 1)
    rows = [(rng.choice("ab"), rng.choice(["u", "v"]), start + dt.timedelta(hours=rng.randint(0, 200)), rng.choice([None, 0.0, 5.0, 7.5]))
            for _ in range(300)]
    wanted = []
    for key, group in groupby(sorted(rows, key=lambda r: r[:3]), key=lambda r: r[:2]):
        prices = {}
        for _, _, at, price in group:
            known = [p for p in (prices.get(at), price) if p is not None]
            prices[at] = min(known, default=None)
        points = list(prices.items())
        wanted += [(*key, at, old, new) for (_, old), (at, new) in zip(points, points[1:]) if old != new]
    df = spark.createDataFrame(rows, "seller_slug string, product_url string, local_time timestamp_ntz, price double")
    found = history.price_changes(df).collect()
    order = repr
    assert sorted((tuple(r[:5]) for r in found), key=order) == sorted(wanted, key=order)
    assert all(r.pct_change is None or r.previous_price for r in found)


def test_lowest_price_of_the_days_before(spark):
    rng, start = random.Random(4), dt.datetime(2026, 1, 1)
    rows = {(s, t, start + dt.timedelta(minutes=rng.choice([0, 7, 600]), days=rng.randrange(80))): float(rng.randint(1, 99))
            for s in "ab" for t in ("x", None) for _ in range(60)}
    rows |= {("a", "x", start + dt.timedelta(days=d, seconds=s)): 50.0 - d for d in (0, 30) for s in range(5)}
    df = spark.createDataFrame([(s, "u", t, at, p) for (s, t, at), p in rows.items()],
                               "seller_slug string, product_url string, title string, local_time timestamp_ntz, price double")
    found = {(r.seller_slug, r.title, r.local_time): (r.earlier, r.lowest_before) for r in history.lowest_before(df).collect()}
    assert found.keys() == rows.keys()
    for (s, t, at), result in found.items():
        earlier = [p for (s2, t2, at2), p in rows.items() if (s2, t2) == (s, t) and at - dt.timedelta(days=30) <= at2 < at]
        assert result == (len(earlier), min(earlier, default=None))
