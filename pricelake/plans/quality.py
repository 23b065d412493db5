"""Data tests on staging and the marts.

A test selects its violating rows and passes when there are none.  Null
passes every comparison test except ``not_null`` and ``not_empty_string``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions.text import strip_ws
from pricelake.operators import temporal
from pricelake.plans.marts import Marts
from pricelake.plans.silver import published_staging
from pricelake.schemas import LOCAL_ZONE

BOOLEAN_TEXTS = ("0", "1", "TRUE", "FALSE", "true", "false")


def column_test(df: DataFrame, key: list[str], column: str, test: str, **args) -> DataFrame:
    """Violating rows of one generic column test: ``(test, row_ref, value)``.

    Tests: not_null, unique, accepted_values(values), relationships(parent,
    parent_column), accepted_range(min_value, max_value), boolean_values,
    not_empty_string, positive_value and valid_url.
    """
    c = F.col(column)
    ref = F.concat_ws("|", *[F.col(k).cast("string") for k in key])
    base = df.select(ref.alias("row_ref"), c.alias("_v"))
    v = F.col("_v")
    if test == "not_null":
        bad = base.filter(v.isNull())
    elif test == "unique":
        counts = base.filter(v.isNotNull()).groupBy("_v").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
        bad = base.join(counts.select("_v"), "_v", "left_semi")
    elif test == "accepted_values":
        bad = base.filter(v.isNotNull() & ~v.isin(*args["values"]))
    elif test == "relationships":
        parent = args["parent"].select(F.col(args["parent_column"]).alias("_v")).filter(F.col("_v").isNotNull())
        bad = base.filter(v.isNotNull()).join(parent.distinct(), "_v", "left_anti")
    elif test == "accepted_range":
        cond = F.lit(False)
        if args.get("min_value") is not None:
            cond = cond | (v < args["min_value"])
        if args.get("max_value") is not None:
            cond = cond | (v > args["max_value"])
        bad = base.filter(cond)
    elif test == "boolean_values":
        bad = base.filter(v.isNotNull() & ~v.cast("string").isin(*BOOLEAN_TEXTS))
    elif test == "not_empty_string":
        bad = base.filter(v.isNull() | (strip_ws(v.cast("string")) == ""))
    elif test == "positive_value":
        bad = base.filter(v < 0)
    elif test == "valid_url":
        s = v.cast("string")
        bad = base.filter(v.isNotNull() & ~(s.startswith("http://") | s.startswith("https://")))
    else:
        raise ValueError(f"unknown column test {test}")
    return bad.select(F.lit(test).alias("test"), "row_ref", F.col("_v").cast("string").alias("value"))


def check_discounts(staging: DataFrame) -> DataFrame:
    """Rows whose discount amount, percentage and flag disagree with the prices, once per rule."""
    amt, pct, has = F.col("product_discount_amount"), F.col("product_discount_percentage"), F.col("product_has_discount")
    cur, old = F.col("product_current_price"), F.col("product_old_price")
    rules = {
        "amount": (has == 1) & (F.abs(amt - (old - cur)) > 0.01),
        "percentage": (has == 1) & (old > 0) & (F.abs(pct - F.try_divide(old - cur, old) * 100) > 0.5),
        "flag_positive": (has == 1) & ((amt <= 0) | (pct <= 0)),
        "no_discount_zero": (has == 0) & ((amt != 0) | (pct != 0)),
    }
    arr = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()])
    return (staging.select(F.explode(F.array_compact(arr)).alias("rule"), "product_url", "seller_slug"))


def check_image_flag(products: DataFrame) -> DataFrame:
    """Products flagged as having an image although their URL is ``missing_url``, or the reverse."""
    missing = F.lower("product_image_url") == "missing_url"
    return products.where(F.when(missing, F.col("product_has_image_url") == 1).otherwise(F.col("product_has_image_url") == 0)
                          & F.col("product_image_url").isNotNull()).select(
        "product_sk", "product_name", F.col("product_has_image_url").cast("int").alias("product_has_image_url"), "product_image_url")


def check_calendar(dates: DataFrame, times: DataFrame) -> DataFrame:
    """Date and time rows whose flags contradict each other, as ``(check, key)``."""
    month = F.col("month")
    season_of = (F.when(month.isin(12, 1, 2), "Winter").when(month.isin(3, 4, 5), "Spring")
                 .when(month.isin(6, 7, 8), "Summer").otherwise("Autumn"))
    d_rules = {
        "quarter_month": F.col("quarter") != F.ceil(month / 3),
        "season_month": F.col("season") != season_of,
        "season_flags": (F.col("is_winter").cast("int") + F.col("is_spring").cast("int")
                         + F.col("is_summer").cast("int") + F.col("is_autumn").cast("int")) != 1,
        "weekend_day": F.col("is_weekend") != F.col("day_name").isin("Friday", "Saturday"),
        "day_of_week_range": ~F.col("day_of_week").between(1, 7),
    }
    t_rules = {
        "am_pm": (F.col("is_am") == F.col("is_pm")) | (F.col("is_am") != (F.col("meridiem") == "AM")),
        "part_of_day": (F.col("is_morning").cast("int") + F.col("is_afternoon").cast("int")
                        + F.col("is_evening").cast("int") + F.col("is_night").cast("int")) != 1,
    }

    def failures(df, rules, key):
        arr = F.array(*[F.when(F.coalesce(c, F.lit(True)), F.lit(n)) for n, c in rules.items()])
        return df.select(F.explode(F.array_compact(arr)).alias("check"), F.col(key).cast("string").alias("key"))

    return failures(dates, d_rules, "date_id").unionByName(failures(times, t_rules, "time_id"))


def check_orphan_facts(marts: Marts) -> DataFrame:
    """Facts whose date, product, seller or time key is null or has no dimension row."""
    checks = [("date", "date_id", marts.date), ("product", "product_sk", marts.product),
              ("seller", "seller_sk", marts.seller), ("time", "time_id", marts.time)]
    out = None
    for name, key, dim in checks:
        keys = dim.select(key).filter(F.col(key).isNotNull()).distinct()
        orphans = marts.fact.select("fact_id", key).join(keys, key, "left_anti") \
            .select("fact_id", F.lit(name).alias("missing"))
        out = orphans if out is None else out.unionByName(orphans)
    return out


def check_fact_grain(fact: DataFrame) -> DataFrame:
    grain = ["product_sk", "seller_sk", "date_id", "time_id"]
    return fact.groupBy(*grain).agg(F.count(F.lit(1)).alias("occurrences")).filter("occurrences > 1")


def check_row_counts(staging: DataFrame, fact: DataFrame) -> DataFrame:
    parts = ["product_url", "date_id", "time_id", "product_seller"]
    src = staging.select(*parts).dropna().distinct().agg(F.count(F.lit(1)).alias("source_grains"))
    facts = fact.agg(F.count(F.lit(1)).alias("fact_rows"))
    return src.crossJoin(facts).withColumn("matches", F.col("source_grains") == F.col("fact_rows"))


def check_freshness(local_times: DataFrame, as_of: dt.date | str = "2027-01-01",
                    warn_days: int = 3, error_days: int = 7) -> DataFrame:
    """Age of the newest local date against ``as_of``: pass, warn or error."""
    as_of_date = F.lit(str(as_of)[:10]).cast("date")
    newest = local_times.agg(F.max(F.to_date("local_time")).alias("newest"))
    age = F.datediff(as_of_date, F.col("newest"))
    return newest.select("newest", age.cast("int").alias("age_days")).withColumn(
        "status", F.when(F.col("age_days") <= warn_days, "pass")
        .when(F.col("age_days") <= error_days, "warn").otherwise("error"))


def feed_report(listings: DataFrame) -> DataFrame:
    """Per seller feed: rows, bad prices, non-absolute URLs, Arabic titles, zone mismatches and counts."""
    price = strip_ws(F.col("product_current_price"))
    url = F.col("product_url")
    return listings.groupBy("seller_slug").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(price.isNull() | ~price.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")).alias("non_numeric_prices"),
        F.count_if(url.isNull() | ~(url.startswith("http://") | url.startswith("https://"))).alias("non_absolute_urls"),
        F.count_if(F.col("title").rlike(r"[\x{0600}-\x{06FF}]")).alias("arabic_titles"),
        F.count_if(~F.coalesce(F.col("timestamp_timezone") == "Africa/Cairo", F.lit(False))).alias("zone_mismatches"),
        F.count_distinct(F.regexp_replace(url, r"\?.*$", "")).alias("distinct_urls"),
        F.count_distinct(F.when(strip_ws(F.col("product_category")) != "", strip_ws(F.col("product_category")))).alias("categories"),
        F.count_distinct(F.when(strip_ws(F.col("product_brand")) != "", strip_ws(F.col("product_brand")))).alias("brands"),
    )


PARTS_OF_DAY = ("morning", "afternoon", "evening", "night")
SEASONS = ("Winter", "Spring", "Summer", "Autumn")

#: Inclusive ranges of columns, in whichever table they are.
RANGES = {
    "product_current_price": (0, None), "product_old_price": (0, None), "product_discount_amount": (0, None),
    "product_discount_percentage": (0, 100), "product_weight": (0, None), "product_count": (0, None),
    "day": (1, 31), "month": (1, 12), "quarter": (1, 4), "day_of_week": (1, 7), "day_of_year": (1, 366),
    "week_of_year": (1, 53), "hour_12": (1, 12), "hour_24": (0, 23), "minute": (0, 59), "second": (0, 59), "time_id": (0, 235959),
}
#: The only values of columns.
VALUES = {
    "month_name": temporal.MONTH_NAMES, "day_name": temporal.DAY_NAMES, "season": SEASONS, "meridiem": ("AM", "PM"),
    "part_of_day": PARTS_OF_DAY, "timestamp_timezone": (LOCAL_ZONE,),
}
#: Columns that may be null; all others must be filled.
OPTIONAL = ("product_ram", "product_storage", "product_old_price", "product_current_price", "product_url", "product_name")


def declared_tests(df: DataFrame, key: str | None) -> list[tuple[str, str, Column]]:
    """(test, column, violated) of every column test that a table's columns call for."""
    tests = []
    for c, kind in df.dtypes:
        v = F.col(c)
        if c not in OPTIONAL or c == key:
            tests.append(("not_null", c, v.isNull()))
        if kind == "string" and c not in OPTIONAL:
            tests.append(("not_empty_string", c, strip_ws(v) == ""))
        if c in RANGES:
            low, high = RANGES[c]
            tests.append(("accepted_range", c, (v < low) | (F.lit(False) if high is None else v > high)))
        if c in VALUES:
            tests.append(("accepted_values", c, ~v.isin(*VALUES[c])))
        if c.startswith(("is_", "product_has_", "product_is_")) or c == "product_availability":
            tests.append(("boolean_values", c, ~v.cast("string").isin(*BOOLEAN_TEXTS)))
        if c == "product_url":
            tests.append(("valid_url", c, ~(v.startswith("http://") | v.startswith("https://"))))
    return tests


def count_violations(df: DataFrame, model: str, tests: list[tuple[str, str, Column]]) -> DataFrame:
    """One pass over ``df`` counting the violating rows of many tests."""
    one = df.agg(*(F.count_if(F.coalesce(violated, F.lit(False))).alias(f"t{i}") for i, (_, _, violated) in enumerate(tests)))
    results = F.array(*(F.struct(F.lit(model).alias("model"), F.lit(test).alias("test"), F.lit(column).alias("column_name"),
                                 F.col(f"t{i}").alias("failures")) for i, (test, column, _) in enumerate(tests)))
    return one.select(F.explode(results).alias("r")).select("r.*")


def quality_report(marts: Marts) -> DataFrame:
    """Every data test on the stored staging table and marts, with its number of failing rows.

    Column tests of a table take one pass over it; keys, references and rules between columns
    take one each."""
    tables = {"staging": (published_staging(marts.staging), None), "fact_product": (marts.fact, "fact_id"),
              "dim_product": (marts.product, "product_sk"), "dim_seller": (marts.seller, "seller_sk"),
              "dim_date": (marts.date, "date_id"), "dim_time": (marts.time, "time_id"), "time_spine": (marts.spine(), "date_day")}
    reports = [count_violations(df, name, declared_tests(df, key)) for name, (df, key) in tables.items()]

    def add(model: str, test: str, column: str, failing: DataFrame) -> None:
        reports.append(failing.agg(F.count("*").alias("failures")).select(
            F.lit(model).alias("model"), F.lit(test).alias("test"), F.lit(column).alias("column_name"), "failures"))

    for name, (df, key) in tables.items():
        if key:
            add(name, "unique", key, df.groupBy(key).count().where("count > 1"))
    orphans = check_orphan_facts(marts)
    for name, column in (("date", "date_id"), ("product", "product_sk"), ("seller", "seller_sk"), ("time", "time_id")):
        add("fact_product", "relationships", column, orphans.where(F.col("missing") == name))
    add("fact_product", "grain", "*", check_fact_grain(marts.fact))
    add("fact_product", "row_count", "*", check_row_counts(marts.staging, marts.fact).where("not matches"))
    add("staging", "discounts", "*", check_discounts(marts.staging))
    add("dim_product", "image_flag", "product_has_image_url", check_image_flag(marts.product))
    add("dim_date", "calendar", "*", check_calendar(marts.date, marts.time))
    return reduce(DataFrame.unionByName, reports).withColumn("passed", F.col("failures") == 0)


def step_row_counts(df: DataFrame, name: str) -> tuple[DataFrame, object]:
    """Attach a row-count observation named ``name``; read it after the plan's one action.

    Returns the observed frame and the ``Observation`` whose ``get`` gives
    ``{"rows": n}`` once an action ran, with no extra pass over the data.
    """
    from pyspark.sql import Observation
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs
