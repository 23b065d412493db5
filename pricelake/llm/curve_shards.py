"""Shards along a Hilbert curve over several metadata columns.

Each column is cut into ``2 ** bits`` levels with about equally many rows.  The levels are a
cell's coordinates, and its place on the Hilbert curve is the first sort key.  Neighbours on the
curve are close in every column at once, so the files of a shard cover narrow ranges of all the
columns, and readers can skip most files whichever column they filter on.

Shards are consecutive runs of that order.  Their row counts differ by one at most.  No task
sorts more than about ``ROWS_PER_TASK`` rows of a crowded cell: such cells are split by a hash of
``doc_id`` and counted first.

Defined results: nulls come before all values of a column; a table with fewer rows than shards
leaves some shards empty; rows that are equal in all columns and ``doc_id`` may swap slots.
"""

from __future__ import annotations

from itertools import product
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROWS_PER_TASK = 100_000


def curve_place(levels: tuple[int, ...], bits: int) -> int:
    """Place of a cell on the Hilbert curve, by Skilling's transform of its coordinates."""
    axes, last = list(levels), len(levels) - 1
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i, axis in enumerate(axes):
            if axis >> bit & 1:
                axes[0] ^= below
            else:
                swap = (axes[0] ^ axes[i]) & below
                axes[0] ^= swap
                axes[i] ^= swap
    for i in range(last):
        axes[i + 1] ^= axes[i]
    flip = 0
    for bit in range(bits - 1, 0, -1):
        flip ^= ((1 << bit) - 1) * (axes[last] >> bit & 1)
    place = 0
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | (axis ^ flip) >> bit & 1
    return place


def as_number(column: str, kind: str, prefix: str) -> Column:
    """A number that sorts like the column; texts count by the six bytes behind their common prefix."""
    if kind != "string":
        number = F.col(column).cast("double")
    else:
        rest = F.hex(F.substring(F.col(column).cast("binary"), len(prefix.encode()) + 1, 6))
        number = F.conv(F.rpad(rest, 12, "0"), 16, 10).cast("double")
    return F.coalesce(number, F.lit(float("-inf")))


def with_curve(docs: DataFrame, columns: list[str], bits: int) -> DataFrame:
    """Add ``curve``, the place of each row's cell."""
    kinds = dict(docs.dtypes)
    texts = [c for c in columns if kinds[c] == "string"]
    ends = docs.agg(F.count("*").alias("n"), *(f(c).alias(f"{name}_{c}") for c in texts for name, f in (("min", F.min), ("max", F.max)))).first()
    prefixes = {c: commonprefix([ends[f"min_{c}"] or "", ends[f"max_{c}"] or ""]) for c in texts}
    numbers = {c: as_number(c, kinds[c], prefixes.get(c, "")) for c in columns}
    steps = [i / 2 ** bits for i in range(1, 2 ** bits)]
    cuts = docs.agg(*(F.percentile_approx(x, steps).alias(c) for c, x in numbers.items())).first()
    cell = F.lit(0)
    for c, number in numbers.items():
        level = sum((F.when(number > cut, 1).otherwise(0) for cut in sorted(set(cuts[c] or []))), F.lit(0))
        cell = cell * 2 ** bits + level
    # 2 ** (bits * columns) rows, whatever the size of the corpus.
    places = [(i, curve_place(levels, bits)) for i, levels in enumerate(product(range(2 ** bits), repeat=len(columns)))]
    table = docs.sparkSession.createDataFrame(places, "cell int, curve int")
    return docs.withColumn("cell", cell.cast("int")).join(F.broadcast(table), "cell").drop("cell")


def shard_and_slot(place: str, shards: int, total: int) -> tuple[Column, Column]:
    """Shard and place within it of the row at ``place`` (from 0) of ``total``; counts differ by one at most."""
    shard = f"((bigint({place}) + 1) * {shards} - 1) div {max(1, total)}"
    return F.expr(f"int({shard})"), F.expr(f"{place} - ({shard}) * {total} div {shards}")


def curve_shards(docs: DataFrame, columns: list[str], shards: int, bits: int = 4) -> DataFrame:
    """Add ``curve``, ``shard`` and ``slot`` (place within the shard, from 0), replacing columns of those names."""
    docs = with_curve(docs.drop("curve", "shard", "slot", "cell"), columns, bits)
    cells = docs.groupBy("curve").agg(F.count("*").alias("rows")).select(
        "curve", F.ceil(F.col("rows") / ROWS_PER_TASK).alias("parts"),
        (F.sum("rows").over(Window.orderBy("curve")) - F.col("rows")).alias("cell_start"))
    rows = docs.join(F.broadcast(cells), "curve").withColumn("part", F.expr("pmod(xxhash64(doc_id), parts)"))
    parts = rows.groupBy("curve", "part").agg(F.count("*").alias("rows")).select(
        "curve", "part", (F.sum("rows").over(Window.partitionBy("curve").orderBy("part")) - F.col("rows")).alias("part_start"))
    shard, slot = shard_and_slot("place", shards, docs.count())
    place = F.row_number().over(Window.partitionBy("curve", "part").orderBy("doc_id")) - 1
    return (rows.withColumn("place", F.col("cell_start") + place).join(parts, ["curve", "part"])
            .withColumn("place", F.col("place") + F.col("part_start"))
            .withColumns({"shard": shard, "slot": slot})
            .drop("part", "parts", "place", "cell_start", "part_start"))


def write_shards(sharded: DataFrame, path: str, files: int) -> None:
    """Write one folder per shard; each of the about ``files`` files is one stretch of the curve."""
    ordered = sharded.repartitionByRange(files, "shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)


def shard_report(spark: SparkSession, tables: str, shards: int = 24) -> DataFrame:
    """The shard and slot of every document, ordered by language, source and length."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{tables}/documents.parquet").select(
        "doc_id", "lang", "source", "n_chars", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return curve_shards(docs, ["lang", "source", "n_chars"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve")
