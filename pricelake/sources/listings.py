"""Seller listing files: reading, conforming to the contract, validating and exporting."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions.text import blank_to_null, strip_ws
from pricelake.schemas import CONTRACT_FIELDS
from pricelake.session import materialize


class ContractError(ValueError):
    """A delivered file breaks the listing contract."""


def missing_contract_columns(df: DataFrame) -> list[str]:
    present = set(df.columns)
    return [c for c in CONTRACT_FIELDS if c not in present]


def require_contract_columns(df: DataFrame) -> None:
    """Fail when any of the 18 contract columns is absent."""
    missing = missing_contract_columns(df)
    if missing:
        raise ContractError(f"listing files lack contract columns: {', '.join(missing)}")


def read_seller_files(spark: SparkSession, paths: list[str], multi_line: bool = False) -> DataFrame:
    """Read headered CSV seller files as all-string columns, each field by its name in the file's header.

    Columns may come in any order and extra ones are ignored; a file that lacks a contract column
    stops the run.  ``paths`` are groups of files (folders or patterns) that share a header.  The
    seller is the folder name of each file (``.../<seller>/<file>.csv``); ``source_file`` is its path.
    """
    def read(path: str) -> DataFrame:
        rows = (spark.read.option("header", True).option("escape", '"').option("enforceSchema", False)
                .option("multiLine", multi_line).csv(path))
        missing = missing_contract_columns(rows)
        if missing:
            raise ContractError(f"{path} lacks contract columns: {', '.join(missing)}")
        file = F.col("_metadata.file_path")
        return rows.select(file.alias("source_file"), F.regexp_extract(file, r"([^/]+)/[^/]+$", 1).alias("seller_slug"), *CONTRACT_FIELDS)

    return reduce(DataFrame.unionByName, map(read, paths))


def conform_contract(listings: DataFrame) -> DataFrame:
    """Project the 18 contract fields, stripped of edge white space, blanks as null.

    ``source_file`` and ``seller_slug`` are carried along; inner text, case and
    null-like words are left as they are.
    """
    require_contract_columns(listings)
    return listings.select(
        "source_file", "seller_slug",
        *[blank_to_null(F.col(c)).alias(c) for c in CONTRACT_FIELDS],
    )


def _is_blank(c) -> F.Column:
    return F.col(c).isNull() | (strip_ws(F.col(c)) == "")


def validate_listing_files(listings: DataFrame) -> DataFrame:
    """One report row per delivered file: rows, rows lacking URL or current price, pass flag."""
    require_contract_columns(listings)
    invalid = _is_blank("product_url") | _is_blank("product_current_price")
    return (listings.groupBy("source_file")
            .agg(F.min("seller_slug").alias("seller_slug"),
                 F.count(F.lit(1)).alias("rows"),
                 F.count_if(invalid).alias("invalid_rows"))
            .withColumn("passed", (F.col("rows") > 0) & (F.col("invalid_rows") == 0)))


# Reference SQL (DuckDB dialect) of the per-file validation report.
VALIDATE_LISTING_FILES_SQL = """
SELECT source_file,
       min(seller_slug) AS seller_slug,
       count(*) AS rows,
       count(*) FILTER (WHERE product_url IS NULL
                          OR regexp_replace(product_url, '^\\s+|\\s+$', '', 'g') = ''
                          OR product_current_price IS NULL
                          OR regexp_replace(product_current_price, '^\\s+|\\s+$', '', 'g') = '') AS invalid_rows,
       count(*) > 0 AND count(*) FILTER (WHERE product_url IS NULL
                          OR regexp_replace(product_url, '^\\s+|\\s+$', '', 'g') = ''
                          OR product_current_price IS NULL
                          OR regexp_replace(product_current_price, '^\\s+|\\s+$', '', 'g') = '') = 0 AS passed
FROM listings
GROUP BY source_file
"""


def require_valid_files(listings: DataFrame) -> None:
    """Stop the run if any file fails its validation.

    The names of all failing files go to a table, which the error names."""
    bad = materialize(validate_listing_files(listings).where("not passed"), "failed-files")
    count = bad.count()
    if count:
        raise ContractError(f"{count} listing files failed validation; they are listed in {bad.inputFiles()[0].rsplit('/', 1)[0]}")


def export_listings(df: DataFrame, csv_path: str | None = None, json_path: str | None = None,
                    compression: str | None = None) -> None:
    """Write the same listings as quoted CSV and as JSON lines, in contract order."""
    cols = [c for c in CONTRACT_FIELDS if c in df.columns]
    out = df.select(*cols)
    if csv_path:
        w = out.write.mode("errorifexists").option("header", True).option("escape", '"').option("quoteAll", True)
        if compression:
            w = w.option("compression", compression)
        w.csv(csv_path)
    if json_path:
        w = out.write.mode("errorifexists")
        if compression:
            w = w.option("compression", compression)
        w.json(json_path)
