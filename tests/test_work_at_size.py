"""What keeps the work of large tables in bounds: stored steps, one reading of each row and small portions."""

from pyspark.sql import functions as F

from pricelake.operators import imputation
from pricelake.plans import context, jobs, over_time, silver
from pricelake.sources import listings


def stored_steps(df) -> set:
    """Names of the stored steps and tables that a result reads."""
    return {path.rsplit("/", 2)[-2].rsplit("-", 1)[0] for path in df.inputFiles()}


def test_rankings_read_the_stored_categories(spark, sf001):
    assert stored_steps(jobs.category_rankings(spark, sf001)) == {"ranked"}


def test_discounts_are_looked_up_in_stored_observations(spark, sf001):
    assert stored_steps(over_time.real_discounts(spark, sf001)) == {"observations"}


def test_brand_labels_are_stored_before_titles_meet_them(spark, sf001):
    assert "brand-labels" in stored_steps(jobs.dictionary_brand(spark, sf001))


def test_open_keys_take_one_pass_over_the_rows(spark):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def category(title):
        reads.add(1)
        return None

    rows = spark.createDataFrame([("Tea 5 g",), ("tea 9 g",)], "title string").repartition(1).select(
        "title", category("title").alias("category"))
    rows = rows.select("title", "category", F.col("category").alias("subcategory"), F.lit("Ambry").alias("brand"))
    lookup = spark.createDataFrame([("subcategory", "tea", "drinks")], "target string, key string, predicted_value string")
    assert [tuple(r) for r in imputation.unseen_keys(rows, lookup).collect()] == [("category", "tea")]
    assert reads.value == 2


def test_cleaning_takes_small_portions(spark, sf001, monkeypatch):
    monkeypatch.setattr(context, "PORTION_BYTES", 20_000)
    ctx = context.ListingContext(spark, sf001)
    assert ctx.portions.rdd.getNumPartitions() > 15
    assert ctx.portions.count() == ctx.listings.count()


def test_shuffled_steps_keep_small_portions(spark, sf001, monkeypatch):
    names = "spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before, during = [spark.conf.get(n) for n in names], []
    monkeypatch.setattr(context, "PORTION_BYTES", 20_000)
    monkeypatch.setattr(context, "materialize", lambda df, label: during.extend(int(spark.conf.get(n)) for n in names) or df)
    assert context.ListingContext(spark, sf001).staging.columns
    assert during[0] > 15 and during[1] == 20_000
    assert [spark.conf.get(n) for n in names] == before


def test_deduplication_carries_only_the_listing(spark, sf001):
    ctx = context.ListingContext(spark, sf001)
    rows = listings.conform_contract(ctx.listings)
    kept, keyed = silver.keyed_survivors(rows, ctx.profiles), silver.dedup_survivors(silver.keyed_rows(rows, ctx.profiles))
    assert set(kept.columns) == set(keyed.columns)
    assert kept.select(keyed.columns).exceptAll(keyed).isEmpty() and keyed.exceptAll(kept.select(keyed.columns)).isEmpty()
    plan = kept._jdf.queryExecution().optimizedPlan().toString().splitlines()
    sorted_rows = next(line for line in plan if "Aggregate [seller_slug" in line)
    assert "product_url" in sorted_rows and "date_id" not in sorted_rows and "price_strategy" not in sorted_rows
