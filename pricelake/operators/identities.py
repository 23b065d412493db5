"""Removal of duplicates by several identities, one after the other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.session import materialize


def drop_duplicates_in_turn(rows: DataFrame, key: str, within: list[str], identities: dict[str, Column],
                            first: list[Column]) -> DataFrame:
    """``rows`` with ``removed_by`` and ``duplicate_of``, both null for those that stay.

    Each identity is sought among the rows that the earlier ones left, within groups of equal ``within``
    columns; a null one matches nothing.  Of equal rows the one that sorts first by ``first`` and the
    unique column ``key`` stays, and the others name it.  Every step is stored, because the next one reads it twice."""
    order = F.struct(*[c.alias(f"o{i}") for i, c in enumerate(first)], F.col(key).alias("id"))
    done, left = [], rows
    for name, identity in identities.items():
        # Rows without an identity get one of their own, so that they don't meet in one task.
        left = left.withColumn("_identity", F.coalesce(F.concat(F.lit("="), identity), F.col(key).cast("string")))
        groups = left.groupBy(*within, "_identity").agg(F.min(order)["id"].alias("_stays"))
        step = materialize(left.join(groups, [*within, "_identity"]).drop("_identity"), f"identity-{name}")
        removed = F.col(key) != F.col("_stays")
        done.append(step.where(removed).withColumn("removed_by", F.lit(name)).withColumnRenamed("_stays", "duplicate_of"))
        left = step.where(~removed).drop("_stays")
    result = left
    for removed in done:
        result = result.unionByName(removed, allowMissingColumns=True)
    return result
