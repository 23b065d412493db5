"""Catalogue table loads, date limits, predictors that fail, and readers of sizes in titles."""

import datetime as dt
import json

import pytest

from pricelake.functions import titles
from pricelake.operators import imputation, pricing, temporal
from pricelake.plans import jobs


def test_warehouse_job(spark, odd):
    expected = jobs.dedup_listings(spark, odd)
    table = jobs.load_warehouse_table(spark, odd, "loads.listings")
    assert table.count() == expected.count() and table.exceptAll(expected).isEmpty()


def test_dates_out_of_range(spark):
    df = spark.sql("select date'2026-01-01' a, date'0001-01-01' - interval 1 day b, timestamp_ntz'9999-12-31 23:00:00' + interval 1 day c, "
                   "cast(null as date) d, 5 e, timestamp'9999-12-31 23:00:00Z' + interval 2 day f")
    row = temporal.limit_dates(df, "2026-07-01").selectExpr("*", "unix_seconds(f) g").drop("f").first()
    noon = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    assert tuple(row) == (dt.date(2026, 1, 1), dt.date(2026, 7, 1), dt.datetime(2026, 7, 1, 3), None, 5, noon.timestamp())


def test_only_open_keys_reach_the_next_predictor(spark, tmp_path):
    calls = str(tmp_path / "calls")

    def first(target, keys):
        with open(calls, "a") as log:
            log.write(json.dumps([target, keys]) + "\n")
        if target == "brand":
            raise TimeoutError
        return json.dumps([{"input_key": k, "predicted_value": " " if k == "k1" else "FIRST "} for k in keys])

    def second(target, keys):
        assert target == "brand" or keys == ["k1"]
        return json.dumps([{"input_key": k, "predicted_value": "second"} for k in keys if k != "b0"])

    keys = spark.createDataFrame([("category", f"k{i}") for i in range(3)] + [("brand", "b0"), ("brand", "b1")], "target string, key string")
    found = {(r.input_key, r.predicted_value, r.predictor) for r in imputation.ask_predictors(keys.coalesce(1), [first, second], 2).collect()}
    assert found == {("k0", "FIRST", 0), ("k1", "second", 1), ("k2", "FIRST", 0), ("b1", "second", 1)}
    with open(calls) as log:
        asked = [json.loads(line) for line in log]
    assert asked.count(["brand", ["b0", "b1"]]) == 3 and asked.count(["category", ["k0", "k1"]]) == 1


def test_failover_job_fills_the_cache(spark, odd, tmp_path):
    first = jobs.predict_with_failover(spark, odd, additions=str(tmp_path))
    assert first.count() == jobs.unseen_keys(spark, odd).count() > 0
    assert first.where("predictor != if(length(key) % 2 = 0, 1, 2) or predictor is null or predicted_value != lower(element_at(split(key, ' '), -1))").isEmpty()
    assert jobs.predict_with_failover(spark, odd, additions=str(tmp_path)).isEmpty()


def test_memory_and_storage_in_titles(spark):
    expected = {"RTX 4060 VRAM 8GB": (None, None), "Phone RAM: 64GB": (64, None), "8GB RAM 256GB": (8, 256), "2 x 8GB DDR4 RAM": (16, None),
                "RAM: 16 GB": (16, None), "8/256GB": (8, 256), "16GB memory 1TB SSD": (16, 1024), "8GB Rampage": (None, None),
                "8 GB DDR5 RAM 512 GB SSD": (8, 512), "GPU 12GB": (None, None), "64GB SSD RAM 8GB": (8, 64), None: (None, None)}
    df = spark.createDataFrame([(t,) for t in expected], "t string").select("t", titles.ram_gb("t").alias("ram"), titles.storage_gb("t").alias("storage"))
    assert {r.t: (r.ram, r.storage) for r in df.collect()} == expected


def test_units_stand_behind_their_number(spark):
    expected = {("Net 500 g", None): ("Gram", 500, 1), ("approx. 2 kg", None): ("Kilogram", 2, 1), ("1.5L", None): ("Liter", 1.5, 1),
                ("12", None): ("Piece", 0, 12), ("3 rolls", None): ("Rolls", 3, 1), ("n/a", "Tea 3 bags 250 g"): ("Gram", 250, 1),
                (None, "Tea 6 pcs"): ("Piece", 0, 6), (None, "Tea 500gb"): ("Piece", 0, 1), ("fresh", "Tea 5 g"): ("Piece", 0, 1)}
    df = pricing.add_units(spark.createDataFrame(list(expected), "product_weight string, title string"))
    assert {(r.product_weight, r.title): (r.measuring_unit, r.weight_value, r.count_value) for r in df.collect()} == expected
