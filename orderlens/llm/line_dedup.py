"""Removing repeated lines across documents, also those that differ by one character.

Two lines are within one edit (a character inserted, deleted or replaced) exactly if they
share a member of their deletion neighbourhoods: the line itself and all variants with one
character less. Every line therefore emits its variants as hashed keys, lines with a common
key meet, their edit distance is checked, and each line points to the earliest that it
matches. Variants keep the position of the missing character: lines that lack the same one
are all within one edit of each other, so each needs only the earliest of them, never all
pairs.

A line of a thousand characters has a thousand variants, so lines that cannot have a
neighbour emit none. Lines within one edit agree on their first or their last half; a bitmap
of bounded size tells which halves occur in different lines.

The earliest line is the one in the document with the smallest id, then the uppermost. A
line goes if an earlier one equals it, or is within one edit and both have ``NEAR_CHARS``
characters or more (in shorter ones, one edit is a large part). Lines of white space stay.
Texts are split at line feeds. A null text has no lines. Rows that repeat both id and text count
as one document, so their lines don't count as repeats of each other. Different texts are
documents of their own, also if they share an id or have none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.exact_dedup import FILTER_CELLS, is_set
from orderlens.llm.text import documents
from orderlens.session import store

NEAR_CHARS = 10

_FACTOR = 0x9E3779B97F4A7C15


def deletion_keys(line: str) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of the line and of each of its variants with one character less, and
    the positions of the missing characters, -1 for the line itself."""
    codes = np.frombuffer(line.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    codes = (codes + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    codes ^= codes >> np.uint64(32)
    power = np.cumprod(np.full(len(codes) + 1, _FACTOR, np.uint64))
    before = np.concatenate(([np.uint64(0)], np.cumsum(codes * power[:-1], dtype=np.uint64)))
    # Characters after the missing one move up by one place: one factor less.
    back = np.uint64(pow(_FACTOR, -1, 1 << 64))
    keys = np.concatenate((before[-1:], before[:-1] + (before[-1] - before[1:]) * back))
    return keys, np.arange(-1, len(codes))


def lines_of(docs: DataFrame) -> DataFrame:
    """(at, line) for each line with more than white space; ``at`` is its document's id and a hash
    of the text, and the line's number in it, from 0."""
    # Hashed before the texts are taken apart, or each line would hash the whole text again.
    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.split("text", "\n", -1).alias("lines"))
    lines = hashed.select("doc_id", "text_hash", F.posexplode("lines").alias("line_no", "line"))
    place = F.struct("doc_id", "text_hash", "line_no").alias("at")
    return lines.filter(F.col("line").rlike(r"[^\x20\x09-\x0D]")).select(place, "line")


def _half_keys() -> Column:
    """Hashes of the halves that a line has in common with a neighbour: of two lines within
    one edit, the longer one's length says how long a half is."""
    length = F.char_length("line")
    keys = []
    for longer in (length, length + 1):
        half = F.floor(longer / 2).cast("int")
        for end, part in ((0, F.substring("line", F.lit(1), half)), (1, F.substring("line", length - half + 1, half))):
            keys.append(F.xxhash64(part, longer, F.lit(end)))
    return F.array(*keys)


def _with_shared_half(lines: DataFrame, cells: int) -> DataFrame:
    """The lines that agree with a different one on a half."""
    own = lines.select(F.xxhash64("line").alias("hash"), F.explode(_half_keys()).alias("key"))
    shared = own.groupBy("key").agg(F.min("hash").alias("a"), F.max("hash").alias("b")).filter("a <> b")
    bits = shared.select(F.pmod("key", F.lit(cells)).alias("cell")).groupBy(F.bitmap_bucket_number("cell").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits")
    )
    probed = lines.withColumn("cells", F.transform(_half_keys(), lambda key: F.pmod(key, F.lit(cells))))
    bits = store(bits)
    for i in range(4):
        one = bits.select(F.col("bucket").alias(f"bucket{i}"), F.col("bits").alias(f"bits{i}"))
        probed = probed.join(F.broadcast(one), F.bitmap_bucket_number(F.col("cells")[i]) == F.col(f"bucket{i}"), "left")
    found = [is_set(F.col(f"bits{i}"), F.col("cells")[i]) for i in range(4)]
    return probed.filter(found[0] | found[1] | found[2] | found[3]).select("at", "line")


def near_lines(lines: DataFrame, cells: int = FILTER_CELLS) -> DataFrame:
    """(line, earlier) for each distinct line with an earlier one within one edit; ``earlier``
    is where the earliest such line stands first."""
    long = lines.filter(F.char_length("line") >= NEAR_CHARS)
    distinct = store(_with_shared_half(long, cells).groupBy("line").agg(F.min("at").alias("at")))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [deletion_keys(line) for line in batch["line"].to_pylist()]
            rows = np.repeat(np.arange(len(found)), [len(keys) for keys, _ in found])
            keys = np.concatenate([keys for keys, _ in found]) if found else np.empty(0, np.uint64)
            places = np.concatenate([places for _, places in found]) if found else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["at"].take(pa.array(rows)), pa.array(keys.view(np.int64)), pa.array(places)], ["at", "key", "place"]
            )

    kind = distinct.schema["at"].dataType.simpleString()
    variants = distinct.mapInArrow(emit, f"at {kind}, key long, place long")
    alike, same_place = Window.partitionBy("key"), Window.partitionBy("key", "place")
    # A whole line matches all variants equal to it; a variant matches whole lines and
    # variants that lack a character at the same place.
    whole = F.min(F.when(F.col("place") == -1, F.col("at"))).over(alike)
    earliest = F.when(F.col("place") == -1, F.min("at").over(alike)).otherwise(F.least(whole, F.min("at").over(same_place)))
    met = variants.withColumn("earlier", earliest).filter("earlier < at").groupBy("at").agg(F.min("earlier").alias("earlier"))
    other = distinct.select(F.col("at").alias("earlier"), F.col("line").alias("other"))
    pairs = distinct.join(met, "at").join(other, "earlier")
    return pairs.filter(F.levenshtein("line", "other", 1).between(0, 1)).select("line", "earlier")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, line_no, first_doc_id, first_line_no) for each line that goes, with the
    place of the earliest line that it repeats."""
    lines = lines_of(docs)
    near = near_lines(lines)
    places = lines.select("at", F.xxhash64("line").alias("hash"), F.xxhash64(F.lit(1), "line").alias("check"))
    firsts = places.groupBy("hash", "check").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    same = firsts.select("hash", "check", F.col("first").alias("earlier"))
    close = near.select(F.xxhash64("line").alias("hash"), F.xxhash64(F.lit(1), "line").alias("check"), "earlier")
    earlier = same.unionByName(close).groupBy("hash", "check").agg(F.min("earlier").alias("earlier"))
    # Stored, so that the join can split the places of a line that many documents share.
    found = places.join(store(earlier), ["hash", "check"]).filter("earlier < at")
    return found.select(
        "at.doc_id", "at.text_hash", "at.line_no", F.col("earlier.doc_id").alias("first_doc_id"), F.col("earlier.line_no").alias("first_line_no")
    )


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated lines cut from their texts, all other columns unchanged."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, gone: pa.Array) -> pa.Array:
        kept = []
        for text, numbers in zip(texts.to_pylist(), gone.to_pylist()):
            if text is not None and numbers:
                numbers = set(numbers)
                text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in numbers)
            kept.append(text)
        return pa.array(kept, pa.string())

    document = (F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    gone = repeated_lines(docs).groupBy(*document).agg(F.collect_set("line_no").alias("_gone"))
    own = F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("row.text") == F.col("_hash"))
    joined = docs.select(F.struct("*").alias("row")).join(gone, own, "left")
    text = cut("row.text", "_gone")
    return joined.select(*(text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))


def cleaned_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that earlier documents or lines have already."""
    return without_repeated_lines(documents(spark, source_dir)).select("doc_id", "text")
