"""Filling missing category, subcategory and brand from cached model predictions.

Predictions live in an append-only cache table ``(target, input_key,
predicted_value, cached_at)``.  Lookups are equi-joins on a normalised key.
Rows that need no lookup get a key that can never match and is spread by a
hash, so a mostly-resolved table does not pile its rows into one join
partition.  New predictions come from user-supplied predictors that run on
executors over distinct keys (``extend_cache``); they are appended to the
cache first and joined from the stored result.
"""

from __future__ import annotations

import json
import logging
import re
import time
import uuid
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions.text import class_key, is_null_like, name_key
from pricelake.session import materialize, stored_version

log = logging.getLogger(__name__)

TARGETS = ("category", "subcategory", "brand")
CLASS_KEY_TARGETS = ("category", "subcategory")

# Words used when nothing resolves an attribute.
FALLBACKS = {"brand": "unbranded", "category": "unknown", "subcategory": "unknown"}


def lookup_key_for(target: str, title) -> Column:
    """Key under which a target's prediction for a title is cached."""
    k = name_key(title)
    return class_key(k) if target in CLASS_KEY_TARGETS else k


def cache_lookup(cache: DataFrame) -> DataFrame:
    """One usable prediction per (target, key): the latest, ties by the smallest value."""
    usable = cache.filter(F.col("predicted_value").isNotNull()
                          & (F.trim(F.col("predicted_value")) != ""))
    nk = name_key(F.col("input_key"))
    key = F.when(F.col("target").isin(*CLASS_KEY_TARGETS), class_key(nk)).otherwise(nk)
    keyed = usable.select("target", key.alias("key"), "predicted_value",
                          F.unix_micros("cached_at").alias("_t")).filter(F.col("key") != "")
    return (keyed.groupBy("target", "key")
            .agg(F.min(F.struct((-F.col("_t")).alias("t"), F.col("predicted_value").alias("v")))
                 .alias("w"))
            .select("target", "key", F.col("w.v").alias("predicted_value")))


def _spread_key(key: Column, needed: Column, spread: Column) -> Column:
    """The key where a lookup is needed, else a never-matching key spread by hash."""
    return F.when(needed, key).otherwise(F.concat(F.lit("\u0001"), spread.cast("string")))


def fill_from_cache(df: DataFrame, lookup: DataFrame, title_col: str = "title",
                    cols: dict | None = None, fallbacks: bool = True) -> DataFrame:
    """Fill null attributes from ``lookup`` (see ``cache_lookup``), then fallbacks.

    ``cols`` maps target names to the columns holding the current values
    (default ``category``, ``subcategory``, ``brand``).
    """
    cols = cols or {"category": "category", "subcategory": "subcategory", "brand": "brand"}
    title = F.col(title_col)
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    out = df.withColumn("_spread", spread)
    # Category and subcategory share the class key: one join serves both.
    class_lookup = (lookup.filter(F.col("target").isin(*CLASS_KEY_TARGETS))
                    .groupBy("key")
                    .agg(F.max(F.when(F.col("target") == "category", F.col("predicted_value"))).alias("_p_category"),
                         F.max(F.when(F.col("target") == "subcategory", F.col("predicted_value"))).alias("_p_subcategory"))
                    .withColumnRenamed("key", "_ck"))
    brand_lookup = (lookup.filter(F.col("target") == "brand")
                    .select(F.col("key").alias("_bk"), F.col("predicted_value").alias("_p_brand")))
    need_class = is_null_like(F.col(cols["category"])) | is_null_like(F.col(cols["subcategory"]))
    need_brand = is_null_like(F.col(cols["brand"]))
    out = out.withColumns({
        "_ck": _spread_key(lookup_key_for("category", title), need_class, F.col("_spread")),
        "_bk": _spread_key(lookup_key_for("brand", title), need_brand, F.col("_spread")),
    })
    out = out.join(class_lookup, "_ck", "left").join(brand_lookup, "_bk", "left")
    filled = {}
    for target, c in cols.items():
        v = F.when(~is_null_like(F.col(c)), F.col(c)).otherwise(F.col(f"_p_{target}"))
        if fallbacks:
            v = F.coalesce(F.when(~is_null_like(v), v), F.lit(FALLBACKS[target]))
        filled[c] = v
    return out.withColumns(filled).drop("_spread", "_ck", "_bk", "_p_category",
                                        "_p_subcategory", "_p_brand")


def apply_fallbacks(df: DataFrame, cols: dict | None = None) -> DataFrame:
    """Without predictions: unresolved brand is ``unbranded``, category and subcategory ``unknown``."""
    cols = cols or {"category": "category", "subcategory": "subcategory", "brand": "brand"}
    return df.withColumns({c: F.coalesce(F.when(~is_null_like(F.col(c)), F.col(c)),
                                         F.lit(FALLBACKS[t])) for t, c in cols.items()})


def unseen_keys(df: DataFrame, lookup: DataFrame, title_col: str = "title",
                cols: dict | None = None) -> DataFrame:
    """Distinct (target, key) of unresolved rows that the cache cannot answer."""
    cols = cols or {"category": "category", "subcategory": "subcategory", "brand": "brand"}
    missing = F.array_compact(F.array(*[F.when(is_null_like(F.col(c)), F.lit(target)) for target, c in cols.items()]))
    # Exploding, unlike a filter per target, works out each row's attributes once.
    titles = df.select(F.col(title_col).alias("title"), F.explode(missing).alias("target")).distinct()
    key = F.when(F.col("target").isin(*CLASS_KEY_TARGETS), lookup_key_for("category", "title")).otherwise(
        lookup_key_for("brand", "title"))
    wanted = titles.select("target", key.alias("key")).filter(F.col("key") != "").distinct()
    return wanted.join(lookup.select("target", "key"), ["target", "key"], "left_anti")


# ---------------------------------------------------------------- predictors

#: Takes a target and keys and returns reply text: a JSON array of objects with ``input_key`` and
#: ``predicted_value``, or an object whose first member is that array, plain or in a code fence.
Predictor = Callable[[str, list[str]], str]


def last_word(target: str, keys: list[str]) -> str:
    """A stand-in for a model: each key's last word."""
    return json.dumps([{"input_key": k, "predicted_value": k.split(" ")[-1]} for k in keys])


def read_reply(reply: str, asked: list[str]) -> dict[str, str]:
    """Answers to asked keys; raises ``ValueError`` for a reply of another form."""
    found = json.loads(re.sub(r"^\s*```\w*|```\s*$", "", reply))
    if isinstance(found, dict):
        found = next(iter(found.values()), None)
    if not isinstance(found, list) or not all(isinstance(x, dict) for x in found):
        raise ValueError("a reply must hold a list of objects")
    by_form, answers = {k.strip().lower(): k for k in asked}, {}
    for x in found:
        key, value = by_form.get(str(x.get("input_key")).strip().lower()), str(x.get("predicted_value") or "").strip()
        if key is not None and value:
            answers.setdefault(key, value)
    return answers


def fail_always(target: str, keys: list[str]) -> str:
    """A stand-in for a model that is out of reach."""
    raise ConnectionError("no answer")


def last_word_of_even(target: str, keys: list[str]) -> str:
    """A stand-in that answers only keys with an even number of characters."""
    return last_word(target, [k for k in keys if len(k) % 2 == 0])


STAND_INS = (fail_always, last_word_of_even, last_word)


def request(predictor: Predictor, target: str, asked: list[str], attempts: int, wait_seconds: float) -> dict[str, str]:
    """Answers to one request, sent up to ``attempts`` times; none, and a line in the log, if it fails for good."""
    for attempt in range(1, attempts + 1):
        try:
            return read_reply(predictor(target, asked), asked)
        except Exception as error:
            if attempt == attempts:
                log.warning("no predictions of %s for %d keys from %r on: %r", target, len(asked), asked[0], error)
            elif wait_seconds:
                time.sleep(wait_seconds * 2 ** (attempt - 1))
    return {}


def ask_predictors(keys: DataFrame, predictors: Sequence[Predictor], batch_size: int = 50, attempts: int = 3,
                   wait_seconds: float = 0) -> DataFrame:
    """(``target``, ``input_key``, ``predicted_value``, ``predictor``): answers for (target, key) rows.

    Executors ask for at most ``batch_size`` keys of one target at a time.  Only keys without an answer go
    to the next predictor; ``predictor`` is the position of the one that answered.  Failed requests stop nothing."""
    def run(batches):
        for pdf in batches:
            rows = []
            for target, group in pdf.groupby("target"):
                left = group["key"].tolist()
                for number, predictor in enumerate(predictors):
                    found = {}
                    for start in range(0, len(left), batch_size):
                        found |= request(predictor, target, left[start:start + batch_size], attempts, wait_seconds)
                    rows += [(target, key, value, number) for key, value in found.items()]
                    left = [key for key in left if key not in found]
            yield pd.DataFrame(rows, columns=["target", "input_key", "predicted_value", "predictor"])

    return keys.select("target", "key").mapInPandas(
        run, "target string, input_key string, predicted_value string, predictor int")


def ask_predictor(keys: DataFrame, predictor: Predictor, batch_size: int = 50) -> DataFrame:
    """Answers of one predictor, asked once; open keys are left to the next run."""
    return ask_predictors(keys, [predictor], batch_size, attempts=1).drop("predictor")


def extended_cache(cache: DataFrame, additions: str | None) -> DataFrame:
    """The prediction cache with the answers that earlier runs stored under ``additions``."""
    spark = cache.sparkSession
    if not additions or stored_version(spark, additions) is None:
        return cache
    return cache.unionByName(spark.read.parquet(additions).select(cache.columns))


def extend_cache(rows: DataFrame, cache: DataFrame, predictor: Predictor, additions: str) -> DataFrame:
    """Ask for every key of ``rows`` without a cached answer; append and return the answers."""
    open_keys = unseen_keys(rows, cache_lookup(extended_cache(cache, additions)))
    run = f"{additions}/run={uuid.uuid4().hex}"
    ask_predictor(open_keys, predictor).withColumn("cached_at", F.current_timestamp()).write.parquet(run)
    return rows.sparkSession.read.parquet(run)


def predict_with_failover(rows: DataFrame, cache: DataFrame, predictors: Sequence[Predictor], additions: str,
                          attempts: int = 3) -> DataFrame:
    """One row per key of ``rows`` without a cached answer, with the answer and the predictor that gave it, if any.

    The answers are appended to the cache first, so a run that is repeated asks only for what is still open."""
    keys = materialize(unseen_keys(rows, cache_lookup(extended_cache(cache, additions))), "open-keys")
    path = f"{additions}/run={uuid.uuid4().hex}"
    answers = ask_predictors(keys, predictors, attempts=attempts).withColumns({
        "predicted_value": F.lower(F.trim("predicted_value")), "cached_at": F.current_timestamp()})
    answers.write.parquet(path)
    stored = rows.sparkSession.read.schema(answers.schema).parquet(path).withColumnRenamed("input_key", "key")
    return keys.join(stored, ["target", "key"], "left").select("target", "key", "predictor", "predicted_value")


def compact_cache(cache: DataFrame) -> DataFrame:
    """One row per (target, input_key): the latest answer, ties by the smallest value (nulls last)."""
    order = F.struct((-F.unix_micros("cached_at")).alias("t"), F.col("predicted_value").isNull().alias("n"),
                     F.col("predicted_value").alias("v"), F.col("cached_at").alias("at"))
    return (cache.groupBy("target", "input_key").agg(F.min(order).alias("w"))
            .select("target", "input_key", F.col("w.v").alias("predicted_value"), F.col("w.at").alias("cached_at")))


def write_compacted(cache: DataFrame, out_path: str, rows_per_file: int = 100_000) -> DataFrame:
    """Write the compacted cache as a new version (never over the one being read)."""
    compacted = compact_cache(cache)
    compacted.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file).parquet(out_path)
    return compacted.sparkSession.read.parquet(out_path)


def train_category_model(labelled: DataFrame, key_col: str = "key", label_col: str = "category",
                         num_features: int = 1 << 18):
    """Fit a multinomial naive Bayes model from classification keys to categories (one distributed pass)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, Tokenizer
    indexer = StringIndexer(inputCol=label_col, outputCol="_label", handleInvalid="keep")
    stages = [Tokenizer(inputCol=key_col, outputCol="_words"),
              HashingTF(inputCol="_words", outputCol="_tf", numFeatures=num_features),
              indexer,
              NaiveBayes(featuresCol="_tf", labelCol="_label", predictionCol="_pred", modelType="multinomial")]
    model = Pipeline(stages=stages).fit(labelled)
    labels = model.stages[2].labels
    return model, IndexToString(inputCol="_pred", outputCol="predicted_category", labels=labels)


def predict_categories(model, to_label, keys: DataFrame, key_col: str = "key") -> DataFrame:
    scored = to_label.transform(model.transform(keys.withColumn("category", F.lit(None).cast("string"))))
    return scored.select(key_col, "predicted_category")
