"""Marts brought up to date by delivery day equal those built from all days at once."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from pricelake.plans import daily_marts, over_time
from pricelake.plans.context import ListingContext

STAGED = ("delivery_date date, product_url string, date_id long, time_id int, product_seller string, product_name string, "
          "product_current_price double, product_old_price double")


def deliveries(seed):
    """Rows per day with few addresses, times and names, so that days displace each other."""
    rng = random.Random(seed)
    days = [None, dt.date(2026, 1, 5), dt.date(2026, 1, 6)]
    return {day: [(day, rng.choice(["u", "v", None]), rng.choice([20260104, 20260105]), rng.choice([0, 1]), "s",
                   rng.choice(["a", "b", None]), rng.choice([1.0, 2.0, None]), rng.choice([3.0, None])) for _ in range(8)] for day in days}


def expected(days):
    def rank(row):
        day = row[0]
        return day is None, -(day or dt.date.min).toordinal(), *((x is None, 0 if x is None else x) for x in row[5:])

    rows = sorted((r for day in days.values() for r in day if r[1]), key=rank, reverse=True)
    return {r[1:5]: r for r in rows}


def found(spark, folder):
    rows = daily_marts.read_observations(spark, folder).select(*(c.split()[0] for c in STAGED.split(", "))).collect()
    assert len({r[1:5] for r in rows}) == len(rows)
    return {r[1:5]: tuple(r) for r in rows}


@pytest.mark.parametrize("order", list(itertools.permutations(range(3)))[::2])
def test_order_of_days_and_repeats_do_not_matter(spark, tmp_path, order):
    first, second = deliveries(1), deliveries(2)
    for i in order:
        daily_marts.take_in(spark.createDataFrame(list(first.values())[i], STAGED), str(tmp_path))
    assert found(spark, str(tmp_path)) == expected(first)
    again = list(first)[order[0]]  # another version of one day, then the first one once more
    daily_marts.take_in(spark.createDataFrame(second[again], STAGED), str(tmp_path))
    assert found(spark, str(tmp_path)) == expected({**first, again: second[again]})
    daily_marts.take_in(spark.createDataFrame(first[again], STAGED), str(tmp_path))
    assert found(spark, str(tmp_path)) == expected(first)


def test_a_date_without_rows_left_disappears_and_a_failed_update_is_made_up_for(spark, tmp_path):
    day, next_day = dt.date(2026, 1, 5), dt.date(2026, 1, 6)
    old, new = (day, "u", 20260104, 0, "s", "a", 1.0, None), (day, "u", 20260105, 0, "s", "a", 1.0, None)
    other = (next_day, "v", 20260106, 0, "s", "a", 1.0, None)
    daily_marts.take_in(spark.createDataFrame([old], STAGED), str(tmp_path))
    over_time.load_days(spark.createDataFrame([new], STAGED), f"{tmp_path}/staging")  # an update that stops here
    assert set(found(spark, str(tmp_path)).values()) == {old}
    daily_marts.take_in(spark.createDataFrame([other], STAGED), str(tmp_path))
    assert set(found(spark, str(tmp_path)).values()) == {new, other}


def test_marts_of_listings_fit_each_other(spark, odd, tmp_path):
    facts = daily_marts.update_marts(spark, odd, str(tmp_path)).cache()
    again = daily_marts.update_marts(spark, odd, str(tmp_path), day="2026-03-01")
    assert facts.count() == facts.select("fact_id").distinct().count() > 0
    assert facts.exceptAll(again).isEmpty() and again.exceptAll(facts).isEmpty()
    staged = over_time.daily_staging_load(spark, odd)
    prices = staged.select("delivery_date", "product_current_price", "product_old_price")
    assert facts.select(prices.columns).distinct().exceptAll(prices.distinct()).isEmpty()
    ctx = ListingContext.of(spark, odd)
    marts = daily_marts.read_marts(spark, str(tmp_path), ctx.holidays, ctx.marketplace)
    for table, key in ((marts.product, "product_sk"), (marts.seller, "seller_sk"), (marts.date, "date_id"), (marts.time, "time_id")):
        keys = table.groupBy(key).count()
        assert keys.where(F.col("count") > 1).isEmpty() and facts.join(keys, key, "left_anti").isEmpty()
        assert keys.join(facts, key, "left_anti").isEmpty()
