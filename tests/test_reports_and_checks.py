"""Reports over a star schema of six facts, with figures worked out by hand, and a bad row for every data check."""

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pricelake.operators import taxonomy
from pricelake.plans import analytics, marts, quality, silver
from pricelake.plans.analytics import ReportFilters
from pricelake.plans.marts import Marts

FACT = ("fact_id string, product_sk string, seller_sk string, date_id bigint, time_id int, product_current_price double, product_old_price double, "
        "product_discount_amount double, product_discount_percentage double, product_has_discount int, product_availability int, "
        "product_count double, product_weight double, product_measuring_unit string")
FACTS = [("f1", "p1", "s1", 20260105, 90000, 40.0, 50.0, 10.0, 20.0, 1, 1, 1.0, 0.0, "Piece"),
         ("f2", "p1", "s2", 20260105, 90000, 60.0, 60.0, 0.0, 0.0, 0, 1, 1.0, 0.0, "Piece"),
         ("f3", "p2", "s1", 20260106, 90000, 100.0, 200.0, 100.0, 50.0, 1, 0, 1.0, 2.0, "Gram"),
         ("f4", "p3", "s3", 20260106, 120000, None, None, 0.0, 0.0, 0, 0, 1.0, 0.0, "Piece"),
         ("f5", "p3", "s3", 20260203, 120000, 2000.0, 2000.0, 0.0, 0.0, 0, 1, 1.0, 0.0, "Piece"),
         ("f6", "gone", "s1", 20260203, 120000, 300.0, 300.0, 0.0, 0.0, 0, 1, 1.0, 0.0, "Piece")]


@pytest.fixture(scope="module")
def star(spark):
    fact = spark.createDataFrame(FACTS, FACT)
    product = spark.createDataFrame(
        [("p1", "Tea", "Acme ", "Drinks", "Tea", "https://a/1", 1, "https://i", 0, 1), ("p2", "Rice", " ", "Grocery", "Rice", "https://a/2", 0, "missing_url", 0, 0),
         ("p3", "Soap", "Zed", None, None, "https://a/3", 1, "https://i", 0, 0)],
        "product_sk string, product_name string, product_brand string, product_category string, product_subcategory string, product_url string, "
        "product_has_image_url int, product_image_url string, product_has_ram int, product_has_storage int")
    seller = spark.createDataFrame([("s1", "alpha", False), ("s2", "Big Market Cairo", False), ("s3", "beta", True)],
                                   "seller_sk string, product_seller string, product_is_marketplace_seller boolean")
    times = marts.dim_time(fact)
    return Marts(staging=None, fact=fact, product=product, seller=seller, date=marts.dim_date(fact, None), time=times, marketplace=("big market",))


@pytest.fixture(scope="module")
def facts(star):
    return analytics.report_facts(star).cache()


def rows(df):
    return [tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in df.collect()]


def test_headline_figures(facts):
    assert rows(analytics.summary_metrics(facts)) == [(6, 4, 3, 500.0, 2000.0, 40.0, 11.6667, 2, 66.6667, 2, 2)]
    assert rows(analytics.summary_metrics(facts.limit(0))) == [(0, 0, 0, 0.0, 0.0, 0.0, 0.0, 0, 0.0, 0, 0)]
    assert rows(analytics.date_bounds(facts)) == [(dt.date(2026, 1, 5), dt.date(2026, 2, 3))]


def test_breakdowns(facts):
    assert rows(analytics.by_category(facts)) == [
        ("Unknown", 3, 1150.0, 0.0, 66.6667, 0), ("Drinks", 2, 50.0, 10.0, 100.0, 1), ("Grocery", 1, 100.0, 50.0, 0.0, 1)]
    assert rows(analytics.by_seller(facts)) == [
        ("alpha", False, 3, 3, 146.6667, 23.3333, 66.6667), ("beta", True, 2, 1, 2000.0, 0.0, 50.0), ("Big Market Cairo", True, 1, 1, 60.0, 0.0, 100.0)]
    assert rows(analytics.top_brands(facts, 2)) == [("Acme", 2, 50.0), ("Unbranded", 2, 200.0)]
    assert [r[1] for r in rows(analytics.price_distribution(facts))] == [1, 2, 0, 1, 0, 1]
    assert [r[1] for r in rows(analytics.discount_distribution(facts))] == [4, 0, 1, 1, 0]
    assert rows(analytics.seller_source_split(facts)) == [("Marketplace", 3), ("alpha", 3)]
    assert ("brand", "Zed", 2) in rows(analytics.facet_options(facts)) and len(rows(analytics.facet_options(facts, 1))) == 3


@pytest.mark.parametrize("chosen, expected", [
    (ReportFilters(), "f1 f2 f3 f4 f5 f6"), (ReportFilters(start_date="2026-01-06", end_date=dt.date(2026, 1, 31)), "f3 f4"),
    (ReportFilters(categories=["Drinks", "Grocery"], sellers=["alpha"]), "f1 f3"), (ReportFilters(brands=["Unbranded"]), "f3 f6"),
    (ReportFilters(platform="marketplace"), "f2 f4 f5"), (ReportFilters(platform="other", availability="out"), "f3"),
    (ReportFilters(availability="in", discount_state="discounted"), "f1"), (ReportFilters(discount_state="not", platform="other"), "f6")])
def test_filters(facts, chosen, expected):
    assert sorted(r.fact_id for r in analytics.filter_listings(facts, chosen).collect()) == expected.split()


def test_platform_counts_leave_the_platform_filter_out(facts):
    assert rows(analytics.platform_counts(facts, ReportFilters(platform="other", availability="in"))) == [(4, 2, 2)]


def test_rankings_and_positions(facts):
    sellers = analytics.by_seller(facts)
    ranked = {(r.ranking, r["rank"]): r.seller for r in analytics.seller_rankings(sellers, 1).collect()}
    assert ranked == {("price", 1): "beta", ("discount", 1): "alpha", ("availability", 1): "Big Market Cairo", ("listings", 1): "alpha", ("products", 1): "alpha"}
    assert rows(analytics.seller_kpis(sellers, facts)) == [("alpha", 1.6667, 2)]
    assert rows(analytics.seller_kpis(sellers.limit(0), facts.limit(0))) == [("N/A", 0.0, 0)]
    assert {r[0]: r[5] for r in rows(analytics.seller_positioning(sellers))} == {"alpha": 52.0, "beta": 38.0, "Big Market Cairo": 24.0}
    cheapest = analytics.category_rankings(analytics.by_category(facts)).where("ranking = 'cheapest'")
    assert [r.category for r in cheapest.orderBy("rank").collect()] == ["Drinks", "Grocery", "Unknown"]


def test_named_metrics(star):
    assert rows(analytics.daily_metrics(star.fact)) == [
        (dt.date(2026, 1, 5), 50.0, 10.0, 2, 2, 1), (dt.date(2026, 1, 6), 100.0, 25.0, 2, 0, 1), (dt.date(2026, 2, 3), 1150.0, 0.0, 2, 2, 0)]
    assert rows(analytics.daily_metrics(star.fact, "month"))[0] == (dt.date(2026, 1, 1), 66.6667, 17.5, 4, 2, 2)
    found = set(rows(analytics.metrics_by_dimension(star, ["category", "is_marketplace"])))
    assert found == {("Drinks", False, 50.0, 10.0, 2, 2, 1), ("Grocery", False, 100.0, 50.0, 1, 0, 1),
                     (None, True, 2000.0, 0.0, 2, 1, 0), (None, False, 300.0, 0.0, 1, 1, 0)}
    with pytest.raises(ValueError):
        analytics.metrics_by_dimension(star, ["colour"])


def test_view_has_clean_flags_and_measures(star):
    view = {r.fact_id: r for r in analytics.listing_view(star).collect()}
    assert (view["f1"].product_has_discount, view["f1"].product_has_storage, view["f1"].brand, view["f1"].is_weekend) == (True, True, "Acme", False)
    assert (view["f4"].product_current_price, view["f4"].category, view["f4"].product_availability) == (0.0, "Unknown", False)
    assert (view["f6"].product_has_image_url, view["f6"].brand, view["f6"].seller) == (False, "Unbranded", "alpha")


# ---------------------------------------------------------------- dimensions, brands and survivors


def test_dimensions_take_the_latest_attributes(spark):
    extra = "product_has_image_url int, product_image_url string, product_has_ram int, product_has_storage int, product_ram string, product_storage string"
    filler = (1, "i", 0, 0, "unknown", "unknown")
    staging = spark.createDataFrame(
        [("u", 20260102, 10, "Old", "b", "c", "d", "shop", False, *filler), ("u", 20260102, 11, "New", "b", "c", "d", "shop", True, *filler),
         (None, 20260103, 1, "Lost", "b", "c", "d", "gone", False, *filler)],
        "product_url string, date_id bigint, time_id int, product_name string, product_brand string, product_category string, product_subcategory string, "
        "product_seller string, product_is_marketplace_seller boolean, " + extra)
    product, = marts.dim_product(staging).collect()
    assert product.product_name == "New" and product.product_sk == "7b774effe4a349c6dd82ad4f4f21d34c"  # MD5 of 'u'
    assert [(r.product_seller, r.product_is_marketplace_seller) for r in marts.dim_seller(staging).collect()] == [("shop", True)]


def test_brand_sources(spark):
    reg = SimpleNamespace(brand_noise=("acme",))
    df = spark.createDataFrame([("combine_first", " Zed ", "Tea", None, "Big tea"), ("combine_first", "n/a", "ACME", None, "Big tea"),
                                ("combine_first", None, "Tea", "acme", "Big tea"), ("title_only", "Zed", "Tea", None, "big tea"),
                                ("combine_first", None, "Tea", None, "Big tea")], "s string, brand string, category string, sub string, title string")
    found = df.select(*taxonomy.brand_candidates(reg, F.col("s"), "brand", "category", "sub", "title")).collect()
    assert [tuple(r) for r in found] == [("Zed", "brand_column"), ("ACME", "category_brand_noise"), ("acme", "subcategory_brand_noise"),
                                         ("Big", "product_name_first_token"), (None, "llm_pending")]


def test_the_latest_observation_survives(spark):
    at = [dt.datetime(2026, 1, d) for d in (1, 2)]
    df = spark.createDataFrame([("s", "k", at[0], "a", "f1", 1), ("s", "k", at[1], "c", "f1", 2), ("s", "k", at[1], "b", "f2", 3), ("s", "k", at[1], "b", "f1", 4),
                                ("s", "k", at[1], None, "f0", 5), ("s", None, at[1], "x", "f1", 6), ("t", "k", at[0], None, "f1", 7)],
                               "seller_slug string, dedup_value string, local_time timestamp_ntz, title string, source_file string, n int")
    assert {(r.seller_slug, r.n, r.kept) for r in silver.dedup_survivors(df).collect()} == {("s", 4, 5), ("t", 7, 1)}


# ---------------------------------------------------------------- data checks, each with a bad row


def test_column_checks_find_their_bad_rows(spark):
    df = spark.createDataFrame([("r1", "a", 5, "https://x"), ("r2", "a", -1, "ftp://x"), ("r3", " ", 99, None), ("r4", None, None, "http://y")],
                               "id string, label string, n int, url string")
    parent = spark.createDataFrame([("a",), (None,)], "label string")

    def bad(column, test, **args):
        return "".join(sorted(r.row_ref for r in quality.column_test(df, ["id"], column, test, **args).collect()))

    assert bad("label", "unique") == "r1r2" and bad("label", "not_null") == "r4" and bad("label", "not_empty_string") == "r3r4"
    assert bad("label", "relationships", parent=parent, parent_column="label") == "r3"
    assert bad("label", "accepted_values", values=["a"]) == "r3" and bad("n", "accepted_range", min_value=0, max_value=10) == "r2r3"
    assert bad("n", "positive_value") == "r2" and bad("url", "valid_url") == "r2" and bad("n", "boolean_values") == "r1r2r3"


def test_discount_rules(spark):
    rows_ = [("ok", 80.0, 100.0, 20.0, 20.0, 1), ("amount", 80.0, 100.0, 30.0, 20.0, 1), ("percentage", 80.0, 100.0, 20.0, 40.0, 1),
             ("flag_positive", 100.0, 100.0, 0.0, 0.0, 1), ("no_discount_zero", 80.0, 100.0, 20.0, 20.0, 0), ("ok", None, None, 0.0, 0.0, 0)]
    df = spark.createDataFrame(rows_, "product_url string, product_current_price double, product_old_price double, product_discount_amount double, "
                                      "product_discount_percentage double, product_has_discount int").withColumn("seller_slug", F.lit("s"))
    assert sorted((r.rule, r.product_url) for r in quality.check_discounts(df).collect()) == sorted((r[0], r[0]) for r in rows_ if r[0] != "ok")


@pytest.mark.parametrize("column, value, check", [
    ("quarter", "4", "quarter_month"), ("season", "'Summer'", "season_month"), ("is_summer", "not is_summer", "season_flags"),
    ("is_weekend", "not is_weekend", "weekend_day"), ("day_of_week", "8", "day_of_week_range"), ("is_am", "not is_am", "am_pm"),
    ("is_night", "not is_night", "part_of_day")])
def test_calendar_rules(star, column, value, check):
    dates, times = star.date.where("date_id = 20260105"), star.time.where("time_id = 90000")
    assert quality.check_calendar(dates, times).isEmpty()
    changed = [d.withColumn(column, F.expr(value).cast(d.schema[column].dataType)) if column in d.columns else d for d in (dates, times)]
    assert [r.check for r in quality.check_calendar(*changed).collect()] == [check]


def test_checks_across_tables(spark, star):
    assert rows(quality.check_orphan_facts(star)) == [("f6", "product")]
    twice = star.fact.union(star.fact.where("fact_id = 'f1'"))
    assert rows(quality.check_fact_grain(star.fact)) == [] and rows(quality.check_fact_grain(twice)) == [("p1", "s1", 20260105, 90000, 2)]
    staging = star.fact.select(F.col("product_sk").alias("product_url"), "date_id", "time_id", F.col("seller_sk").alias("product_seller"))
    assert rows(quality.check_row_counts(staging, star.fact)) == [(6, 6, True)] and rows(quality.check_row_counts(staging, twice)) == [(6, 7, False)]
    seen = spark.createDataFrame([(dt.datetime(2026, 12, 20),), (dt.datetime(2026, 12, 27),)], "local_time timestamp_ntz")
    assert [quality.check_freshness(seen, d).first().status for d in ("2026-12-30", "2027-01-01", "2027-01-04")] == ["pass", "warn", "error"]
