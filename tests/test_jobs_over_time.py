"""Loads by delivery day, price indices, cache growth, crawl state and configured payloads."""

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from pricelake.operators import crawl, imputation, payloads, pricing
from pricelake.plans import jobs, over_time, quality

DELIVERED = ("source_file string, seller_slug string, dedup_value string, title string, local_time timestamp_ntz, "
             "cur_price double, old_price double")


def test_a_day_loaded_again_replaces_only_itself(spark, tmp_path):
    noon = dt.datetime(2026, 1, 5, 12)
    rows = [("x/s_20260105_001.csv", "s", "u", " b ", noon, 2.0, None), ("x/s_20260105_002.csv", "s", "u", "b", noon, 1.0, None),
            ("x/s_20260106_001.csv", "s", "u", "c", noon, 3.0, 4.0), ("x/s_20261306_001.csv", "s", "u", "d", noon, 3.0, 4.0),
            ("x/s_20260106_001.csv", "s", None, "e", noon, 3.0, 4.0)]
    days = over_time.delivered_listings(spark.createDataFrame(rows, DELIVERED))
    over_time.load_days(days, str(tmp_path))
    first = sorted(over_time.read_days(spark, str(tmp_path)).collect(), key=str)
    assert {(str(r.delivery_date), r.title, r.product_current_price, r.merged) for r in first} == {
        ("2026-01-05", "b", 1.0, 2), ("2026-01-06", "c", 3.0, 1), ("None", "d", 3.0, 1)}
    over_time.load_days(days.where("delivery_date = '2026-01-05'"), str(tmp_path))
    assert sorted(over_time.read_days(spark, str(tmp_path)).collect(), key=str) == first
    over_time.load_days(days.where("delivery_date = '2026-01-06'").withColumn("title", F.lit("new")), str(tmp_path))
    assert {r.title for r in over_time.read_days(spark, str(tmp_path)).collect()} == {"b", "new", "d"}


def test_price_index_ignores_changes_of_assortment(spark):
    jan, feb, apr, may = (dt.date(2026, m, 1) for m in (1, 2, 4, 5))
    rows = [("c", "p", jan, 10.0), ("c", "p", jan, 30.0), ("c", "q", jan, 5.0), ("c", "p", feb, 40.0), ("c", "q", feb, 10.0),
            ("c", "luxury", feb, 900.0), ("c", "q", apr, 5.0), ("c", "r", may, 1.0), ("d", "p", feb, 1.0)]
    found = over_time.price_index(spark.createDataFrame(rows, "category string, product string, month date, price double"))
    got = {(r.category, r.month): (r.products, r.matched, round(r.price_index, 6)) for r in found.collect()}
    assert got == {("c", jan): (2, 0, 100.0), ("c", feb): (3, 2, 200.0), ("c", apr): (1, 1, 100.0), ("c", may): (1, 0, 100.0), ("d", feb): (1, 0, 100.0)}
    assert math.isclose(got["c", feb][2], 100 * math.sqrt(40 / 20 * 10 / 5))


def test_cache_grows_until_no_key_is_open(spark, odd, tmp_path):
    first = jobs.extend_prediction_cache(spark, odd, additions=f"{tmp_path}/answers")
    assert first.count() == jobs.unseen_keys(spark, odd).count() > 0
    assert first.where("predicted_value != element_at(split(input_key, ' '), -1)").isEmpty()
    assert jobs.extend_prediction_cache(spark, odd, additions=f"{tmp_path}/answers").isEmpty()


def test_replies_in_all_forms():
    answers = [{"input_key": "A b", "predicted_value": "x"}, {"predicted_value": "y"}, {"input_key": "other", "predicted_value": "z"}]
    for reply in (json.dumps(answers), json.dumps({"items": answers}), f"```json\n{json.dumps(answers)}\n```"):
        assert imputation.read_reply(reply, ["a b", "c"]) == {"a b": "x"}


def test_unreadable_replies_stop_nothing(spark):
    keys = spark.createDataFrame([("brand", "a b"), ("category", "c d")], "target string, key string").coalesce(1)
    found = imputation.ask_predictor(keys, lambda target, asked: "sorry" if target == "brand" else imputation.last_word(target, asked))
    assert [tuple(r) for r in found.collect()] == [("category", "c d", "d")]


def test_crawl_state_keeps_done_urls(spark, tmp_path):
    columns = "run_id long, url string, site string, status string, discovered_at timestamp, updated_at timestamp, attempts int"
    day = dt.datetime(2026, 1, 1)
    crawl.store_state(spark.createDataFrame([(1, "u", "s", "done", day, day, 2), (1, "v", "s", "pending", day, None, 0)], columns), str(tmp_path))
    state = crawl.store_state(spark.createDataFrame([(2, "u", "s", "pending", day, None, 1), (2, "v", "s", "failed", day, day, 1)], columns), str(tmp_path))
    assert {(r.url, r.status, r.attempts, r.last_run) for r in state.collect()} == {("u", "done", 2, 2), ("v", "failed", 1, 2)}


def test_configured_fields_take_the_first_filled_source(spark):
    body = {"data": {"list": [
        {"name": " ", "title": "T", "price": 0, "sale": "7", "link": "/p/1", "custom_attributes": [
            {"attribute_code": "brand", "value": None}, {"attribute_code": "brand", "value": "B"}]}, {"name": {}, "price": 3}]}}
    responses = [(1, "s", "https://s.example/api", json.dumps(body)), (2, "s", "https://s.example/api", '{"data": {"li'),
                 (3, "s", "https://s.example/api", None), (4, "unknown", "https://s.example/api", json.dumps(body))]
    fields = [("s", "items", 0, "path", "data.list"), ("s", "title", 0, "path", "name"), ("s", "title", 1, "path", "title"),
              ("s", "product_current_price", 0, "path", "price"), ("s", "product_current_price", 1, "path", "sale"),
              ("s", "product_url", 0, "path", "link"), ("s", "product_brand", 0, "attribute", "brand")]
    found = payloads.configured_listings(
        spark.createDataFrame(responses, "response_id long, site string, url string, body string").withColumn("fetched_at", F.current_timestamp()),
        spark.createDataFrame(fields, "site string, field string, position int, kind string, source string")).orderBy("place").collect()
    assert [(r.response_id, r.title, r.product_current_price, r.product_url, r.product_brand) for r in found] == [
        (1, "T", "7", "https://s.example/p/1", "B"), (1, None, "3", None, None)]


def test_flags(spark):
    texts = ["Yes ", "متوفر", "غير متوفر", "12.7", "in_stock", None, "99999999999", "-3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(pricing.numeric_flag("t")).collect()] == [1, 1, 0, 12, 0, 0, 0, -3]


def test_data_tests_pass_on_built_marts_and_find_bad_rows(spark, odd):
    report = jobs.quality_report(spark, odd)
    rows = report.collect()
    assert len(rows) > 200 and [r for r in rows if not r.passed] == []
    bad = spark.createDataFrame([(None, "", 1, "MISSING_URL", -1.0, "Monday?", 7), ("k", "n", 0, "https://x", 1.0, "Monday", 0)],
                                "product_sk string, product_name string, product_has_image_url int, product_image_url string, "
                                "product_current_price double, day_name string, is_weekend int")
    failures = {(r.test, r.column_name) for r in quality.count_violations(bad, "t", quality.declared_tests(bad, "product_sk")).where("failures > 0").collect()}
    assert failures == {("not_null", "product_sk"), ("accepted_range", "product_current_price"), ("accepted_values", "day_name"), ("boolean_values", "is_weekend")}
    assert quality.check_image_flag(bad).count() == 2
