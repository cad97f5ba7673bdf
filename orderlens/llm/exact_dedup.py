"""Exact de-duplication of texts with a two-pass Bloom filter.

The first pass counts, for every document, the two filter cells that its text hashes to,
and keeps the cells hit more than once as a bitmap. The second pass looks each document up
in that bitmap: a text with a cell of its own cannot have a copy, so its row passes
straight through, and only the others are shuffled and grouped by digest. False positives
cost a shuffled row, never a wrong result.

Everything is built-in Spark SQL. The filter grows with the number of documents, eight to sixteen
cells for each, up to ``MOST_CELLS``. Its bitmap takes an eighth as many bytes at most, so it is
safe to broadcast. Beyond that it gets fuller, which only lets more rows into the shuffle.

Texts are equal when they are identical after deleting ASCII white space; a null text
counts as empty. Of equal texts the longest original stays (in code points), then the one
with the smallest id, a null id being the smallest. Of texts that share an id and a length, which
then differ in white space only, one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.text import documents
from orderlens.session import store

#: Cells of a filter whose input is not counted.
FILTER_CELLS = 1 << 27
#: Bounds of a filter that grows with its input; the upper one is a bitmap of 256 MB.
LEAST_CELLS, MOST_CELLS = 1 << 20, 1 << 31


def cells_for(rows: int) -> int:
    """Cells of the filter for so many rows: a power of two."""
    return min(max(LEAST_CELLS, 8 << max(rows - 1, 1).bit_length()), MOST_CELLS)


def _without_space(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def _hashed(docs: DataFrame, *carried: Column) -> DataFrame:
    """``carried`` beside each text's digest and length."""
    return docs.select(
        *carried,
        F.sha2(_without_space(F.col("text")), 256).alias("digest"),
        F.char_length(F.coalesce("text", F.lit(""))).alias("length"),
        F.xxhash64("text").alias("spelling"),
    )


def _cells(cells: int) -> list[Column]:
    """The two filter cells of a digest."""
    return [F.pmod(F.xxhash64("digest", F.lit(seed)), F.lit(cells)) for seed in (1, 2)]


def repeated_cells(hashed: DataFrame, cells: int = FILTER_CELLS) -> DataFrame:
    """First pass: the cells that more than one document hits, as bitmaps (bucket, bits)."""
    hit = hashed.select(F.explode(F.array(*_cells(cells))).alias("cell"))
    often = hit.groupBy("cell").count().filter("count > 1")
    return often.groupBy(F.bitmap_bucket_number("cell").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits")
    )


def is_set(bits: Column, cell: Column) -> Column:
    """Whether a bucket's bitmap, null for an empty one, has the bit of ``cell``."""
    position = F.bitmap_bit_position(cell)
    byte = F.conv(F.hex(F.substring(bits, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))


def split_by_filter(hashed: DataFrame, filter_bits: DataFrame, cells: int = FILTER_CELLS) -> tuple[DataFrame, DataFrame]:
    """Second pass: (rows without a copy, rows that may have one)."""
    probed = hashed.select("*", *(cell.alias(f"_cell{i}") for i, cell in enumerate(_cells(cells))))
    for i in range(2):
        bits = filter_bits.select(F.col("bucket").alias(f"_bucket{i}"), F.col("bits").alias(f"_bits{i}"))
        probed = probed.join(
            F.broadcast(bits), F.bitmap_bucket_number(f"_cell{i}") == F.col(f"_bucket{i}"), "left"
        )
    maybe = is_set(F.col("_bits0"), F.col("_cell0")) & is_set(F.col("_bits1"), F.col("_cell1"))
    columns = hashed.columns
    return probed.filter(~maybe).select(*columns), probed.filter(maybe).select(*columns)


def _place() -> Column:
    """Of a group of equal texts the row with the least value stays."""
    return F.struct((-F.col("length")).alias("length"), "doc_id", "spelling")


def copy_groups(docs: DataFrame, cells: int | None = None) -> DataFrame:
    """One row per document (``doc_id``, ``text``): ``keep_id`` is the document that stays
    of its group of equal texts, ``group_size`` the group's rows, ``kept`` whether this one
    stays, ``text_sha256`` the digest of the text without white space.

    Rows that repeat both id and text are one document listed twice: all are marked alike.
    """
    hashed = store(_hashed(docs, F.col("doc_id")))
    cells = cells or cells_for(hashed.count())
    single, maybe = split_by_filter(hashed, repeated_cells(hashed, cells), cells)
    groups = maybe.groupBy("digest").agg(F.min(_place()).alias("first"), F.count(F.lit(1)).alias("group_size"))
    # Stored, so that the join can split the rows of a group that many documents share.
    groups = store(groups)
    grouped = maybe.join(groups, "digest")
    alone = single.select("*", _place().alias("first"), F.lit(1).cast("long").alias("group_size"))
    return grouped.unionByName(alone).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (_place() == F.col("first")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def without_copies(docs: DataFrame, cells: int | None = None) -> DataFrame:
    """``docs`` with one row for each distinct text, all its columns unchanged.

    Rows whose text cannot have a copy are not shuffled. The others are reduced to one row
    per digest on the map side first, so a text held by a third of all rows stays cheap.
    """
    cells = cells or cells_for(docs.count())
    filter_bits = store(repeated_cells(_hashed(docs), cells))
    rows = _hashed(docs, F.struct("*").alias("row"), F.col("doc_id"))
    single, maybe = split_by_filter(rows, filter_bits, cells)
    first = maybe.groupBy("digest").agg(F.min_by("row", _place()).alias("row"))
    return single.select("row.*").unionByName(first.select("row.*"))


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return copy_groups(documents(spark, source_dir))
