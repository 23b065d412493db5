from pricelake.plans import jobs


def test_bronze_equals_batch_decode_and_restart_adds_nothing(spark, odd):
    batch = jobs.decode_messages(spark, odd)
    drained = {r.run: r.rows for r in jobs.stream_drain(spark, odd).collect()}
    assert drained[1] == batch.count() == drained[2]


def test_seller_counts_match_batch(spark, odd):
    from pyspark.sql import functions as F
    batch = (jobs.decode_messages(spark, odd)
             .groupBy(F.coalesce("seller", F.lit("unknown_seller")).alias("seller")).count())
    want = sorted((r.seller, r["count"]) for r in batch.collect())
    got = sorted((r.seller, r.messages) for r in jobs.stream_seller_counts(spark, odd).collect())
    assert got == want


def test_silver_and_staging_from_messages(spark, odd):
    staged = jobs.stream_silver(spark, odd)
    assert staged.columns == jobs.batch_silver_load(spark, odd).columns and not staged.isEmpty()
