"""The star schema, brought up to date after each delivery day.

Two tables grow in loads that are never changed: staging by delivery day, and observations by scrape
date.  An observation is the staged row that counts for its product address, date, time and seller.
A delivery rewrites the observations of those scrape dates only that any version of its days holds.
Facts and dimensions are read from the observations, so they always fit each other.

The number of the last observation load says how far staging has been taken in.  If an update
fails, the marts stay as they were, and the next update takes in what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions.text import blank_to_null
from pricelake.operators import pricing
from pricelake.plans import marts, over_time, silver
from pricelake.plans.context import HOLIDAY_COUNTRY, ListingContext
from pricelake.schemas import CONTRACT_FIELDS
from pricelake.session import new_shared_path

GRAIN = ["product_url", "date_id", "time_id", "product_seller"]


def observations(staged: DataFrame) -> DataFrame:
    """One staged row per address, date, time and seller, with all its columns; rows without an address go.

    The latest delivery day counts (null is the earliest), then the smallest name and the lowest prices, nulls last."""
    rest = [c for c in staged.columns if c not in GRAIN]
    order = [F.col("delivery_date").isNull(), -F.unix_date("delivery_date")]
    for c in ("product_name", "product_current_price", "product_old_price"):
        order += [F.col(c).isNull(), F.col(c)]
    picked = staged.where("product_url is not null").groupBy(*GRAIN).agg(
        F.min(F.struct(*(c.alias(f"o{i}") for i, c in enumerate(order)), *rest)).alias("w"))
    return picked.select(*GRAIN, *(f"w.{c}" for c in rest))


def take_in(staged: DataFrame, folder: str) -> None:
    """Load whole delivery days into staging, then bring the observations in line with it.

    A day that comes again replaces all that it had brought.  ``staged`` holds at least one row of it."""
    over_time.load_days(staged, f"{folder}/staging")
    refresh_observations(staged.sparkSession, folder)


def refresh_observations(spark: SparkSession, folder: str) -> None:
    """Rewrite the observations of all scrape dates that staging loads since the last refresh touch."""
    seen = f"{folder}/observations"
    loads = over_time.read_loads(spark, f"{folder}/staging", "delivery_date", "date")
    days = loads.where(F.col("load") > over_time.newest_load(spark, seen)).select(F.col("delivery_date").alias("changed_day")).distinct()
    # Earlier versions of a day count too: what only they held must go.
    dates = loads.join(days, F.col("delivery_date").eqNullSafe(F.col("changed_day")), "left_semi").select("date_id").distinct()
    fresh = observations(over_time.newest_rows(loads, "delivery_date").join(dates, "date_id", "left_semi"))
    # A row with nothing but the date replaces earlier loads even where no observation is left.
    (fresh.unionByName(dates, allowMissingColumns=True).hint("rebalance", "date_id")
     .write.partitionBy("date_id").parquet(f"{seen}/load={loads.agg(F.max('load')).first()[0]}"))


def read_observations(spark: SparkSession, folder: str) -> DataFrame:
    return over_time.newest_rows(
        over_time.read_loads(spark, f"{folder}/observations", "date_id", "long"), "date_id").where("product_url is not null")


def read_marts(spark: SparkSession, folder: str, holidays: DataFrame | None = None, marketplace: tuple = ()) -> marts.Marts:
    """Facts with the products, sellers, dates and times they refer to."""
    return marts.build_marts(read_observations(spark, folder), holidays, marketplace, HOLIDAY_COUNTRY)


def daily_facts(seen: DataFrame) -> DataFrame:
    """Fact rows of the observations, with the delivery day that each comes from."""
    return seen.select(
        marts.fact_id(*map(F.col, GRAIN)).alias("fact_id"), "delivery_date", F.md5("product_url").alias("product_sk"),
        F.md5("product_seller").alias("seller_sk"), "date_id", "time_id", "product_current_price", "product_old_price",
        "product_discount_amount", "product_discount_percentage", "product_has_discount")


def staged_deliveries(ctx: ListingContext) -> DataFrame:
    """The cleaned staging rows of every delivery day."""
    rows = pricing.add_price_features(ctx.keyed(conformed=False))
    rows = rows.withColumns({c: blank_to_null(F.col(c)) for c in CONTRACT_FIELDS if c != "title"})
    ties = ("product_url", "product_seller")
    placed = {"source_file", "seller_slug", "dedup_value", "local_time", "title", "cur_price", "old_price", *ties}
    latest = over_time.latest_of_day(rows, ties, tuple(c for c in rows.columns if c not in placed))
    cleaned = silver.enrich_rows(latest, ctx.registry, ctx.marketplace)
    return silver.staging_table(cleaned, ctx.cache_lookup, ctx.holidays, HOLIDAY_COUNTRY, carry=("delivery_date",))


def update_marts(spark: SparkSession, tables: str, folder: str | None = None, day: str | None = None) -> DataFrame:
    """Take one delivery day (``yyyy-mm-dd``), or all that there are, into the marts at ``folder``; returns the facts."""
    folder = folder or new_shared_path(spark, "daily-marts")
    staged = staged_deliveries(ListingContext.of(spark, tables))
    take_in(staged if day is None else staged.where(F.col("delivery_date") == F.lit(day).cast("date")), folder)
    return daily_facts(read_observations(spark, folder))
