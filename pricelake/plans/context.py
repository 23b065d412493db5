"""Shared building blocks of the job entry points: inputs, staging and marts from a tables folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pricelake.operators import imputation
from pricelake.plans import analytics, marts as marts_mod, silver
from pricelake.session import materialize, new_shared_path, settings, stored_version
from pricelake.sources import config, listings as listings_src
from pricelake.sources.tables import INPUT_TABLES, read_table, spread, table_path

# Country whose holidays mark the calendar.
HOLIDAY_COUNTRY = "EG"

# Stored size of the listings that one task cleans.
PORTION_BYTES = 8 << 20


_CONTEXTS: dict = {}


class ListingContext:
    """What the jobs of one tables folder share: inputs, the stored staging table and the stored marts.

    Staging and marts are built and written once, by the first job that needs them, and read from
    there by all others.  ``ListingContext.of`` starts anew when an input table has changed.
    """

    @classmethod
    def of(cls, spark: SparkSession, tables_dir: str, as_of=None) -> "ListingContext":
        key = (tables_dir.rstrip("/"), str(as_of))
        version = [stored_version(spark, table_path(tables_dir, name)) for name in INPUT_TABLES]
        ctx = _CONTEXTS.get(key)
        if ctx is None or ctx.spark is not spark or ctx.version != version:
            ctx = _CONTEXTS[key] = cls(spark, tables_dir, as_of)
            ctx.version = version
        return ctx

    def __init__(self, spark: SparkSession, tables_dir: str, as_of=None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.as_of = as_of
        self.version: list | None = None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def listings(self) -> DataFrame:
        return spread(self.table("listings"))

    @cached_property
    def profiles(self) -> DataFrame:
        return self.table("seller_profiles")

    @cached_property
    def registry(self) -> config.TaxonomyRegistry:
        return config.load_registry(self.table("taxonomy_rules"))

    @cached_property
    def marketplace(self) -> tuple:
        return tuple(config.marketplace_names(self.profiles))

    @cached_property
    def holidays(self) -> DataFrame:
        return config.holiday_calendar(self.table("holiday_payloads"))

    @cached_property
    def cache_lookup(self) -> DataFrame:
        return imputation.cache_lookup(self.table("prediction_cache"))

    @cached_property
    def portions(self) -> DataFrame:
        """The listing rows in portions that bound what one task of the cleaning chain holds and takes.

        Stored rows are small, but many times as large in memory, and stored files may be large and unsplittable."""
        if self.listings.rdd.getNumPartitions() >= self.wanted_portions:
            return self.listings
        return self.listings.repartition(self.wanted_portions, "title", "product_url", "scraping_time")

    @cached_property
    def wanted_portions(self) -> int:
        stored = stored_version(self.spark, table_path(self.tables_dir, "listings"))
        return stored[0] // PORTION_BYTES if stored else 0

    def small_shuffles(self):
        """Settings that keep what one task sorts after a shuffle as small as a portion, however many listings there are."""
        partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return settings(self.spark, {
            "spark.sql.shuffle.partitions": str(max(partitions, self.wanted_portions)),
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PORTION_BYTES)})

    def keyed(self, conformed: bool = True) -> DataFrame:
        """Listing rows with profile, local time, keys and dedup value."""
        rows = listings_src.conform_contract(self.portions) if conformed else self.portions
        return silver.keyed_rows(rows, self.profiles, self.as_of)

    def enriched(self, conformed: bool = True) -> DataFrame:
        """Listing rows with every row-level derived column."""
        return silver.enrich_rows(self.keyed(conformed), self.registry, self.marketplace)

    @cached_property
    def survivors(self) -> DataFrame:
        """De-duplicated rows, enriched after the shuffle so only survivors pay for cleaning."""
        kept = silver.keyed_survivors(listings_src.conform_contract(self.portions), self.profiles, self.as_of)
        return silver.enrich_rows(kept, self.registry, self.marketplace)

    @cached_property
    def staging(self) -> DataFrame:
        """The staging table, stored by delivery of the whole folder."""
        with self.small_shuffles():
            return materialize(
                silver.staging_table(self.survivors, self.cache_lookup, self.holidays, HOLIDAY_COUNTRY), "staging")

    @cached_property
    def marts(self) -> marts_mod.Marts:
        """The star schema, written from the stored staging table and read back."""
        built = marts_mod.build_marts(self.staging, self.holidays, self.marketplace, HOLIDAY_COUNTRY)
        with self.small_shuffles():
            return marts_mod.store_marts(built, new_shared_path(self.spark, "marts"))

    @cached_property
    def report_facts(self) -> DataFrame:
        return analytics.report_facts(self.marts)
