import duckdb

from pricelake.plans import jobs
from pricelake.sources import config, listings


def duck(sf_dir, sql, tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf_dir}/{t}.parquet'")
    return con.execute(sql).fetchall()


def as_set(rows):
    return sorted(tuple(r) for r in rows)


def test_validate_listing_files_matches_sql(spark, sf001):
    got = as_set(jobs.validate_listing_files(spark, sf001).collect())
    want = as_set(duck(sf001, listings.VALIDATE_LISTING_FILES_SQL, ["listings"]))
    assert got == want


def test_seller_profile_resolution_matches_sql(spark, sf001):
    got = as_set(jobs.seller_profile_resolution(spark, sf001).collect())
    want = as_set(duck(sf001, config.SELLER_PROFILE_RESOLUTION_SQL, ["listings", "seller_profiles"]))
    assert got == want


def test_holiday_calendar_matches_sql(spark, sf001):
    got = as_set(jobs.holiday_calendar(spark, sf001).collect())
    want = as_set(duck(sf001, config.HOLIDAY_CALENDAR_SQL, ["holiday_payloads"]))
    assert got == want


def test_dedup_by_identity_counts(spark, odd):
    out = jobs.dedup_by_identity(spark, odd)
    total = spark.read.parquet(f"{odd}/listings.parquet").count()
    assert out.count() == total
    per = out.groupBy("seller_slug", "identity").agg({"kept": "count"}).count()
    assert out.filter("kept").count() == per


def test_marts_are_consistent_on_odd_rows(spark, odd):
    assert jobs.check_orphan_facts(spark, odd).count() == 0
    assert jobs.check_fact_grain(spark, odd).count() == 0
    assert jobs.check_discounts(spark, odd).count() == 0
    assert jobs.check_calendar(spark, odd).count() == 0
    r = jobs.check_row_counts(spark, odd).first()
    assert r.matches


def test_dedup_listings_one_row_per_key(spark, odd):
    d = jobs.dedup_listings(spark, odd)
    assert d.count() == d.select("seller_slug", "dedup_value").distinct().count()
    kept = d.agg({"kept": "sum"}).first()[0]
    rows = spark.read.parquet(f"{odd}/listings.parquet")
    from pyspark.sql import functions as F
    assert kept <= rows.count() and kept > 0
    assert d.filter(F.col("dedup_value").isNull()).count() == 0


def test_summary_metrics_one_row(spark, odd):
    rows = jobs.summary_metrics(spark, odd).collect()
    assert len(rows) == 1 and rows[0].total_listings == jobs.fact_product(spark, odd).count()
