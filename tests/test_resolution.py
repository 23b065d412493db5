"""Taxonomy, brand, cached predictions and learned categories on small hand-written inputs."""

import datetime as dt
import random

from pyspark.sql import functions as F

from pricelake.operators import imputation
from pricelake.plans import analytics, jobs
from pricelake.sources import config


def stored(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


RULES = "rule_set string, position int, match string, target string"


def test_aliases_win_over_rules_and_later_positions_over_earlier(spark, tmp_path):
    rules = [("category_alias", 1, " Mobiles ", "phones"), ("category_alias", 2, "mobiles", "smartphones"),
             ("category_rule", 1, "rice|pasta", "grocery"), ("category_rule", 2, "rice", "never"), ("brand_noise", 1, "Acme", None)]
    rows = [("Mobiles", None, "x"), ("basmati RICE", None, "x"), ("Acme", None, "some pasta"), (None, None, "chair")]
    tables = stored(spark, tmp_path, taxonomy_rules=(rules, RULES),
                    listings=(rows, "product_category string, product_subcategory string, title string"))
    found = {r.product_category_raw: r.product_category for r in jobs.normalize_categories(spark, tables).collect()}
    assert found == {"Mobiles": "smartphones", "basmati RICE": "grocery", "Acme": "grocery", None: None}


def test_registry_is_cleaned(spark):
    rules = [("category_alias", 1, " A ", "x"), ("category_alias", 3, "a", "y"), ("brand_noise", 2, "B&amp;C", None), ("brand_noise", 5, "b & c", None)]
    found = config.taxonomy_tables(spark.createDataFrame(rules, RULES)).collect()
    assert {tuple(r) for r in found} == {("category_alias", "a", 3, "y"), ("brand_noise", "b & c", 2, None)}


def test_latest_usable_prediction_fills_unresolved_rows(spark):
    day = dt.datetime(2026, 1, 1)
    cache = [("category", "COLA 330ml ", "drinks", day), ("category", "cola", "soda", day + dt.timedelta(1)), ("category", "cola", None, day + dt.timedelta(2)),
             ("brand", "cola 330ml", "fizz", day), ("brand", "", "none", day)]
    lookup = imputation.cache_lookup(spark.createDataFrame(cache, "target string, input_key string, predicted_value string, cached_at timestamp"))
    rows = spark.createDataFrame([("Cola 330ml", None, "kept", "N/A"), ("Tea", None, None, None)],
                                 "title string, category string, subcategory string, brand string")
    found = {tuple(r[:4]) for r in imputation.fill_from_cache(rows, lookup).select("title", "category", "subcategory", "brand").collect()}
    assert found == {("Cola 330ml", "soda", "kept", "fizz"), ("Tea", "unknown", "unknown", "unbranded")}
    assert {tuple(r) for r in imputation.unseen_keys(rows, lookup).collect()} == {("category", "tea"), ("subcategory", "tea"), ("brand", "tea")}


def test_learned_categories_hold_on_unseen_keys(spark):
    rng = random.Random(5)
    words = {"drinks": ["cola", "juice", "water", "tea"], "tools": ["drill", "saw", "hammer", "wrench"], "toys": ["puzzle", "doll", "blocks", "kite"]}
    rows = [(" ".join(rng.choices(words[c], k=2) + rng.choices(["red", "big", "new"], k=1)), c) for c in rng.choices(list(words), k=600)]
    keys = spark.createDataFrame(rows, "key string, category string").distinct()
    train, held = keys.where(F.xxhash64("key") % 3 != 0), keys.where(F.xxhash64("key") % 3 == 0)
    found = imputation.predict_categories(*imputation.train_category_model(train), held.select("key")).join(held, "key")
    assert found.where("predicted_category = category").count() >= 0.95 * found.count() > 0


def test_rankings_break_ties_by_name(spark):
    rows = [(c, n, p, 0.0, 0.5) for c, n, p in (("b", 3, 5.0), ("a", 3, None), ("c", 1, 0.0))]
    cats = spark.createDataFrame(rows, "category string, total_listings long, avg_price double, avg_discount double, availability_rate double")
    found = analytics.category_rankings(cats).collect()
    ranked = {k: [r.category for r in sorted(found, key=lambda r: r["rank"]) if r.ranking == k] for k in ("listings", "price", "cheapest")}
    assert ranked == {"listings": ["a", "b", "c"], "price": ["b", "c", "a"], "cheapest": ["b"]}
