"""Configuration tables: seller profiles, taxonomy registry and holiday calendar."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.functions.text import normalize_label, strip_ws
from pricelake.session import collect_bounded

# Strategy defaults of a seller without a profile or with a blank setting.
PROFILE_DEFAULTS = {
    "price_strategy": "swap_fix",
    "availability_strategy": "price_fillna",
    "image_strategy": "basic",
    "brand_strategy": "combine_first",
    "dedup_key": "product_url",
    "keep_row_seller": False,
    "time_is_utc": False,
    "is_marketplace": False,
}

# Registry sets of the taxonomy table.
ALIAS_SETS = ("category_alias", "subcategory_alias")
RULE_SETS = ("category_rule", "subcategory_rule")
BRAND_NOISE = "brand_noise"

# A registry larger than this is misuse: it is collected to build expressions.
MAX_REGISTRY_ROWS = 50_000


def profile_key(c) -> F.Column:
    """Seller slugs match ignoring case and surrounding white space."""
    return F.lower(strip_ws(c))


def name_form(c) -> F.Column:
    """Letters and digits of a seller's slug or display name, in lower case: 'Nile Mart' is 'nilemart'."""
    return F.lower(F.regexp_replace(c, r"[^\p{L}\p{N}]", ""))


def with_seller_slug(df: DataFrame, profiles: DataFrame, name_col: str) -> DataFrame:
    """Add ``seller_slug`` for rows that carry a seller's name in any spelling; unknown names keep their form."""
    slugs = profiles.groupBy(name_form("seller_slug").alias("_form")).agg(F.min("seller_slug").alias("_slug"))
    named = df.withColumn("_form", name_form(name_col)).join(slugs, "_form", "left")
    return named.withColumn("seller_slug", F.coalesce("_slug", "_form")).drop("_form", "_slug")


def resolved_profiles(profiles: DataFrame) -> DataFrame:
    """Profiles keyed by their match key with every blank setting filled from the defaults."""
    cols = [profile_key("seller_slug").alias("profile_key"),
            F.col("display_name"), F.lit(True).alias("has_profile")]
    for name, default in PROFILE_DEFAULTS.items():
        cols.append(F.coalesce(F.col(name), F.lit(default)).alias(name))
    prof = profiles.select(*cols)
    # One profile per key even if two slugs differ only in case: the smallest display name wins.
    keep = [c for c in prof.columns if c != "profile_key"]
    return (prof.groupBy("profile_key")
            .agg(F.min(F.struct(*keep)).alias("p"))
            .select("profile_key", "p.*"))


def attach_profiles(df: DataFrame, profiles: DataFrame, slug_col: str = "seller_slug") -> DataFrame:
    """Add the resolved strategy columns of each row's seller; unknown sellers get the defaults."""
    prof = resolved_profiles(profiles).drop("display_name")
    joined = df.withColumn("_profile_key", profile_key(F.col(slug_col))).join(
        prof, F.col("_profile_key") == prof["profile_key"], "left")
    fill = {name: F.coalesce(F.col(name), F.lit(default)) for name, default in PROFILE_DEFAULTS.items()}
    fill["has_profile"] = F.coalesce(F.col("has_profile"), F.lit(False))
    return joined.withColumns(fill).drop("_profile_key", "profile_key")


def seller_profile_resolution(listings: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per listed seller with its resolved cleaning strategies."""
    sellers = listings.select("seller_slug").distinct()
    out = attach_profiles(sellers, profiles)
    return out.select("seller_slug", "has_profile", "price_strategy", "availability_strategy",
                      "image_strategy", "brand_strategy", "dedup_key", "keep_row_seller",
                      "is_marketplace")


# Reference SQL (DuckDB dialect) of the resolved strategies per listed seller.
SELLER_PROFILE_RESOLUTION_SQL = """
WITH sellers AS (SELECT DISTINCT seller_slug FROM listings),
prof AS (
  SELECT lower(regexp_replace(seller_slug, '^\\s+|\\s+$', '', 'g')) AS k, *
  FROM seller_profiles
)
SELECT s.seller_slug,
       p.k IS NOT NULL AS has_profile,
       coalesce(p.price_strategy, 'swap_fix') AS price_strategy,
       coalesce(p.availability_strategy, 'price_fillna') AS availability_strategy,
       coalesce(p.image_strategy, 'basic') AS image_strategy,
       coalesce(p.brand_strategy, 'combine_first') AS brand_strategy,
       coalesce(p.dedup_key, 'product_url') AS dedup_key,
       coalesce(p.keep_row_seller, false) AS keep_row_seller,
       coalesce(p.is_marketplace, false) AS is_marketplace
FROM sellers s
LEFT JOIN prof p ON p.k = lower(regexp_replace(s.seller_slug, '^\\s+|\\s+$', '', 'g'))
"""


def marketplace_names(profiles: DataFrame) -> list[str]:
    """Lower-cased slugs and display names of marketplace sellers."""
    rows = collect_bounded(
        profiles.filter(F.col("is_marketplace"))
        .select(F.lower(strip_ws("seller_slug")).alias("slug"),
                F.lower(strip_ws("display_name")).alias("name")),
        10_000, "marketplace profiles")
    names = set()
    for r in rows:
        for v in (r.slug, r.name):
            if v:
                names.add(v)
    return sorted(names)


# ---------------------------------------------------------------- taxonomy


def taxonomy_tables(rules: DataFrame) -> DataFrame:
    """Clean registry rows keyed by (rule_set, match_key).

    Alias keys are trimmed and lower-cased, the highest position winning on
    repeats.  Rule patterns are kept as written with their positions.
    Brand-noise keys take the label matching form, the lowest position winning.
    """
    alias = (rules.filter(F.col("rule_set").isin(*ALIAS_SETS))
             .withColumn("match_key", F.lower(strip_ws("match")))
             .groupBy("rule_set", "match_key")
             .agg(F.max(F.struct("position", "target")).alias("w"))
             .select("rule_set", "match_key", "w.position", "w.target"))
    rule = (rules.filter(F.col("rule_set").isin(*RULE_SETS))
            .select("rule_set", F.col("match").alias("match_key"), "position", "target"))
    noise = (rules.filter(F.col("rule_set") == BRAND_NOISE)
             .withColumn("match_key", normalize_label(F.col("match")))
             .filter(F.col("match_key").isNotNull())
             .groupBy("rule_set", "match_key")
             .agg(F.min("position").alias("position"))
             .select("rule_set", "match_key", "position", F.lit(None).cast("string").alias("target")))
    return alias.unionByName(rule).unionByName(noise)


# Reference SQL (DuckDB dialect) of the cleaned registry, for alias and rule sets.
TAXONOMY_ALIASES_AND_RULES_SQL = """
SELECT rule_set, match_key, position, target FROM (
  SELECT rule_set, lower(regexp_replace(match, '^\\s+|\\s+$', '', 'g')) AS match_key, position, target,
         row_number() OVER (PARTITION BY rule_set, lower(regexp_replace(match, '^\\s+|\\s+$', '', 'g'))
                            ORDER BY position DESC) AS rn
  FROM taxonomy_rules WHERE rule_set IN ('category_alias', 'subcategory_alias')
) WHERE rn = 1
UNION ALL
SELECT rule_set, match AS match_key, position, target
FROM taxonomy_rules WHERE rule_set IN ('category_rule', 'subcategory_rule')
"""


@dataclass(frozen=True)
class TaxonomyRegistry:
    """The registry as driver-side values used to build Spark expressions."""

    category_aliases: dict = field(default_factory=dict)
    subcategory_aliases: dict = field(default_factory=dict)
    category_rules: tuple = ()
    subcategory_rules: tuple = ()
    brand_noise: tuple = ()

    def aliases(self, kind: str) -> dict:
        return self.category_aliases if kind == "category" else self.subcategory_aliases

    def rules(self, kind: str) -> tuple:
        return self.category_rules if kind == "category" else self.subcategory_rules


def load_registry(rules: DataFrame) -> TaxonomyRegistry:
    """Collect the cleaned registry (configuration of checked size) for expression building."""
    rows = collect_bounded(taxonomy_tables(rules), MAX_REGISTRY_ROWS, "taxonomy registry")
    cat_alias, sub_alias, cat_rules, sub_rules, noise = {}, {}, [], [], []
    for r in rows:
        if r.rule_set == "category_alias" and r.target is not None:
            cat_alias[r.match_key] = r.target
        elif r.rule_set == "subcategory_alias" and r.target is not None:
            sub_alias[r.match_key] = r.target
        elif r.rule_set == "category_rule":
            cat_rules.append((r.position, r.match_key, r.target))
        elif r.rule_set == "subcategory_rule":
            sub_rules.append((r.position, r.match_key, r.target))
        elif r.rule_set == BRAND_NOISE:
            noise.append(r.match_key)
    return TaxonomyRegistry(
        category_aliases=cat_alias,
        subcategory_aliases=sub_alias,
        category_rules=tuple((p, t) for _, p, t in sorted(cat_rules, key=lambda x: x[0])),
        subcategory_rules=tuple((p, t) for _, p, t in sorted(sub_rules, key=lambda x: x[0])),
        brand_noise=tuple(sorted(set(noise))),
    )


# ---------------------------------------------------------------- holidays

HOLIDAY_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("response", T.StructType([
        T.StructField("holidays", T.ArrayType(T.StructType([
            T.StructField("name", T.StringType()),
            T.StructField("date", T.StructType([T.StructField("iso", T.StringType())])),
            T.StructField("type", T.ArrayType(T.StringType())),
        ]))),
    ])),
])


# Reference SQL (DuckDB dialect) of the flattened holiday calendar.
HOLIDAY_CALENDAR_SQL = """
WITH entries AS (
  SELECT country, year, e.pos, e.h
  FROM holiday_payloads,
       unnest(list_transform(
         from_json(payload, '{"response": {"holidays": [{"name": "VARCHAR", "date": {"iso": "VARCHAR"}, "type": ["VARCHAR"]}]}}').response.holidays,
         lambda h, i: {'pos': i, 'h': h})) AS t(e)
), dated AS (
  SELECT country, year, pos, TRY_CAST(substr(h.date.iso, 1, 10) AS DATE) AS date, h.name AS holiday_name,
         coalesce(h.type[1], 'observance') AS holiday_type
  FROM entries
)
SELECT country, date, arg_min(holiday_name, (year, pos)) AS holiday_name,
       arg_min(holiday_type, (year, pos)) AS holiday_type
FROM dated WHERE date IS NOT NULL
GROUP BY country, date
"""


def holiday_calendar(payloads: DataFrame) -> DataFrame:
    """One row per (country, date): the first holiday entry of that date in array order."""
    entries = (payloads
               .select("country", "year",
                       F.posexplode(F.from_json("payload", HOLIDAY_PAYLOAD_SCHEMA)
                                    ["response"]["holidays"]).alias("pos", "h"))
               .select("country", "year", "pos",
                       F.substring(F.col("h.date.iso"), 1, 10).try_cast("date").alias("date"),
                       F.col("h.name").alias("holiday_name"),
                       F.coalesce(F.try_element_at(F.col("h.type"), F.lit(1)),
                                  F.lit("observance")).alias("holiday_type"))
               .filter(F.col("date").isNotNull()))
    return (entries.groupBy("country", "date")
            .agg(F.min(F.struct("year", "pos", "holiday_name", "holiday_type")).alias("w"))
            .select("country", "date", "w.holiday_name", "w.holiday_type"))
