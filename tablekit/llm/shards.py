"""Shards cut from a Hilbert curve through the documents' metadata."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.scratch import running_totals, stored
from tablekit.tables import load

SHARDS = 8
# Each dimension is cut into 2 ** BITS cells that hold about as many rows each.
BITS = 4
DIMENSIONS = ("lang", "source", "size")
# Rows are sorted by place on the curve; equal texts of one place stand side by side.
ORDER = ("curve", "text_crc32", "doc_id")


@functools.cache
def curve_steps(dims: int) -> tuple[list[int], list[int]]:
    """For each orientation of the curve and each corner of a cube: when the curve gets
    to that corner, and how it is oriented there.

    A cube is entered at corner ``entry`` and left along ``axis``. Its sub-cubes follow
    the Gray code seen from there, and each is entered and left in its own way.
    """
    corners = 1 << dims

    def gray(i: int) -> int:
        return i ^ i >> 1

    def turned(x: int, n: int) -> int:
        return (x >> n % dims | x << dims - n % dims) & corners - 1

    def trailing_ones(i: int) -> int:
        return (~i & i + 1).bit_length() - 1

    order, following = [], []
    for entry in range(corners):
        for axis in range(dims):
            for corner in range(corners):
                seen = turned(corner ^ entry, axis + 1)
                at = next(i for i in range(corners) if gray(i) == seen)
                start = gray(2 * ((at - 1) // 2)) if at else 0
                along = trailing_ones(at if at % 2 else at - 1) % dims if at else 0
                order.append(at)
                following.append((entry ^ turned(start, dims - (axis + 1) % dims)) * dims
                                 + (axis + along + 1) % dims)
    return order, following


def hilbert_index(cells: Sequence[Column], bits: int = BITS) -> Column:
    """Place on the Hilbert curve of a point with integer coordinates below 2 ** bits."""
    dims = len(cells)
    states = dims << dims
    orders, nexts = (F.array(*[F.lit(x) for x in t]) for t in curve_steps(dims))
    corners = F.array(*[
        sum((F.when(c.bitwiseAND(F.lit(1 << b)) != 0, 1 << i).otherwise(0)
             for i, c in enumerate(cells)), F.lit(0)) for b in reversed(range(bits))])

    def step(path: Column, corner: Column) -> Column:  # path = index * states + orientation
        at = (path % states * (1 << dims) + corner).cast("int")
        return ((F.floor(path / states) * (1 << dims) + F.get(orders, at)) * states
                + F.get(nexts, at)).cast("long")

    return F.floor(F.aggregate(corners, F.lit(0).cast("long"), step) / states).cast("int")


def even_cuts(df: DataFrame, column: str, cells: int) -> list:
    """At most ``cells - 1`` values of ``column`` that cut its rows into even parts."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("rows"))
    placed = running_totals(counts, [column], "rows")
    part = F.floor(F.col("run_before") * cells / F.col("run_total"))
    found = placed.groupBy(part.alias("part")).agg(F.min(column).alias("cut"))
    return sorted(r["cut"] for r in found.where("part > 0").collect())


def curve_place(columns: Sequence[Column], cuts: Sequence[list]) -> Column:
    """Place on the curve of a row whose ``columns`` are quantised at ``cuts``; NULL and
    what lies below the first cut share cell 0."""
    return hilbert_index([
        sum((F.coalesce((c >= F.lit(cut)).cast("int"), F.lit(0)) for cut in own), F.lit(0))
        for c, own in zip(columns, cuts)])


def text_size() -> Column:
    """UTF-8 bytes of the text plus 1; NULL counts as empty."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")


def text_checksum() -> Column:
    return F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8"))


def on_curve(docs: DataFrame) -> tuple[DataFrame, list[list]]:
    """Metadata of ``docs`` in curve order, and the cuts of the dimensions."""
    rows = stored(docs.select("doc_id", "lang", "source", text_size().alias("size"),
                              text_checksum().alias("text_crc32")), "metadata")
    cuts = [even_cuts(rows, name, 1 << BITS) for name in DIMENSIONS]
    rows = rows.withColumn("curve", curve_place([F.col(c) for c in DIMENSIONS], cuts))
    return running_totals(rows, ORDER), cuts


def curve_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``shard`` of every document and its ``slot`` there, from 0 without gaps.

    Language, source and size in bytes are quantised into cells of about equal weight.
    Documents are sorted by the place of their cell on the Hilbert curve, and the sorted
    run is cut into shards whose row counts differ by one at most. A shard then covers a
    compact box of all three columns, so a filter on any of them skips whole files.
    """
    rows, _ = on_curve(docs)
    shard = F.floor(F.col("run_before") * shards / F.col("run_total"))
    return (rows.withColumn("shard", shard.cast("int"))
            .withColumn("slot", (F.col("run_before") - F.ceil(
                F.col("shard") * F.col("run_total") / shards)).cast("long")))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with their ``shard``, each shard's rows together and in curve order.

    Only metadata is ranked. The key of each shard's first row then tells documents as
    they are read where they belong, so texts move once; rows equal in the whole key
    stay in one shard. An earlier ``shard`` column is replaced.
    """
    rows, cuts = on_curve(docs)
    firsts = (rows.withColumn("shard", F.floor(F.col("run_before") * shards / F.col("run_total")))
              .where("shard > 0").groupBy("shard").agg(F.min(F.struct(*ORDER)).alias("key"))
              .orderBy("shard").collect())
    curve = curve_place([F.col("lang"), F.col("source"), text_size()], cuts)
    key = F.struct(curve.alias("curve"), text_checksum().alias("text_crc32"), F.col("doc_id"))
    kinds = rows.select(F.struct(*ORDER).alias("key")).schema["key"].dataType.simpleString()
    shard = sum(((key >= F.struct(*[F.lit(v) for v in r["key"]]).cast(kinds)).cast("int")
                 for r in firsts), F.lit(0))
    return (docs.withColumn("shard", shard)
            .repartitionByRange("shard", curve, F.col("doc_id"))
            .sortWithinPartitions("shard", curve, F.col("doc_id")))


def run_document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document under the law of equal row counts."""
    docs = load(spark, folder, "documents", "doc_id", "text", "lang", "source")
    return curve_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
