import datetime as dt

from pyspark.sql import functions as F

from pricelake.operators import pricing, temporal
from pricelake.plans import analytics


def test_price_strategies(spark):
    rows = [
        ("swap_fix", "120", "100", None),
        ("swap_fix", "80", None, None),
        ("swap_fix", "80", "0", None),
        ("label_reconstruct", "80", None, "20%"),
        ("label_reconstruct", "80", None, "25 EGP"),
        ("label_reconstruct", "80", None, "25"),
        ("percent_label", "75", None, "25"),
        ("percent_label", "90", None, "100%"),
    ]
    df = spark.createDataFrame(rows, "price_strategy string, product_current_price string, "
                                     "product_old_price string, product_discount string")
    out = pricing.add_price_features(df).collect()
    got = [(r.cur_price, r.old_price, r.has_discount) for r in out]
    assert got[0] == (100.0, 120.0, 1)
    assert round(out[0].discount_percentage, 2) == 16.67 and out[0].discount_amount == 20.0
    assert got[1] == (80.0, 80.0, 0)
    assert got[2] == (0.0, 80.0, 1) and out[2].discount_percentage == 100.0
    assert got[3][1] == 100.0 and got[4][1] == 105.0 and got[5][1] == 80.0
    assert got[6][1] == 100.0
    assert got[7][1] is None and got[7][2] == 0


def test_availability_strategies(spark):
    rows = [("stock_string", "IN_STOCK", 10.0), ("stock_string", "In Stock", 10.0),
            ("stock_string", "unavailable", 10.0), ("price_fillna", "out_of_stock", 10.0),
            ("price_fillna", "No", 10.0), ("price_positive", None, 0.0), ("status", "In Stock", 0.0),
            ("status", "unavailable", 10.0)]
    df = spark.createDataFrame(rows, "s string, t string, p double")
    got = [r.f for r in df.select(pricing.availability_flag(F.col("s"), F.col("t"), F.col("p")).alias("f")).collect()]
    assert got == [1, 0, 1, 1, 0, 0, 1, 0]


def test_units(spark):
    df = spark.createDataFrame([("Rice 2kg", None), ("Eggs 12 pcs", None), ("Chair", None),
                                ("Oil", "1.5 L"), ("Box", "400")], "title string, product_weight string")
    got = [(r.measuring_unit, r.weight_value, r.count_value) for r in pricing.add_units(df).collect()]
    assert got == [("Kilogram", 2.0, 1.0), ("Piece", 0.0, 12.0), ("Piece", 0.0, 1.0),
                   ("Liter", 1.5, 1.0), ("Piece", 0.0, 400.0)]


def test_scrape_times_follow_zone_and_profile(spark):
    cases = [("2026-06-13 22:30:00", False, "2026-06-13 22:30:00"), ("2026-06-13 22:30:00", True, "2026-06-14 01:30:00"),
             ("2026-01-13 22:30", True, "2026-01-14 00:30:00"), ("2026-06-13T22:30:00Z", False, "2026-06-14 01:30:00"),
             ("2026-06-13T22:30:00-0130", True, "2026-06-14 03:00:00"), ("2026-06-13", False, "2026-06-13 00:00:00"),
             ("2026-04-24 00:30:00", False, "2026-04-24 01:30:00"),  # skipped when summer time begins
             ("2026-10-29 23:30:00", False, "2026-10-29 23:30:00"), ("2026-02-30 10:00:00", False, "2027-01-01 02:00:00")]
    df = spark.createDataFrame(cases, "scraping_time string, time_is_utc boolean, wanted string")
    assert [str(r.local_time) for r in temporal.add_local_time(df).collect()] == [c[2] for c in cases]


def test_time_keys_and_calendar(spark):
    df = spark.createDataFrame([("2026-06-13 22:30:00Z",), ("2026-06-13T23:30:00+03:00",), ("junk",),
                                ("2099-01-01 00:00:00",), (None,)], "scraping_time string")
    out = temporal.add_time_keys(df).collect()
    assert (out[0].date_id, out[0].time_id) == (20260614, 13000)
    assert (out[1].date_id, out[1].time_id) == (20260613, 233000)
    as_of_local = dt.datetime(2027, 1, 1, 2, 0, 0)
    assert out[2].local_time == as_of_local and out[3].local_time == as_of_local and out[4].local_time == as_of_local
    cal = temporal.add_date_features(
        spark.createDataFrame([(dt.date(2026, 6, 14),)], "date date"), None).first()
    assert cal.day_name == "Sunday" and cal.day_of_week == 7 and cal.is_workday and cal.is_week_end
    assert not cal.is_weekend and cal.season == "Summer"


def test_bands_keep_empty_rows(spark):
    fact = spark.createDataFrame([(50.0, 0.0), (50.01, 0.5), (1000.0, 10.0), (1000.01, 50.0), (None, None)],
                                 "product_current_price double, product_discount_percentage double")
    prices = {r.price_range: r["count"] for r in analytics.price_distribution(fact).collect()}
    assert prices == {"Under 50 EGP": 1, "50-100 EGP": 1, "100-250 EGP": 0, "250-500 EGP": 0,
                      "500-1000 EGP": 1, "Over 1000 EGP": 1}
    disc = {r.discount_range: r["count"] for r in analytics.discount_distribution(fact).collect()}
    assert disc == {"No Discount": 1, "1-10%": 2, "10-25%": 0, "25-50%": 1, "50%+": 0}
