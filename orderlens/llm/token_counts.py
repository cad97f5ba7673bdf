"""Token counts with a cache keyed by content and tokenizer.

A text's tokens depend on its content and the tokenizer alone, so counts are kept in a
Parquet table under the digests of both. A run joins the documents to that table, encodes
each distinct text that it lacks once, and appends the new counts. Texts enter the digest
as the tokenizer receives them: whole, a null text as an empty one.

The table can be read by many runs at once. Two runs that count the same new text both
append it; readers take one of the equal rows.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.text import documents
from orderlens.session import checkpoint_dir, store

TOKENIZER = "byte_bpe_50k.json"
MOST_TOKENS = 1024
#: Characters handed to the tokenizer at a time (one text at least).
BATCH_CHARS = 1 << 20
#: Words whose counts a task remembers.
MEMO_WORDS = 1 << 20

# A word with the white space before it. White space is Unicode's White_Space property.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACED_WORD = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

CACHE_SCHEMA = "content string, tokenizer string, n_tokens long"


def _splits_at_words(config: dict) -> bool:
    """Whether a tokenizer never joins a word with the white space after it, so that the
    tokens of a text are those of its words."""
    before = config.get("pre_tokenizer") or {}
    plain = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
    return plain and not config.get("normalizer")


def _by_word(count: Callable[[list[str]], list[int]], config: dict) -> Callable[[list[str]], list[int]]:
    """``count``, applied once to each word. Texts that hold one of the tokenizer's added
    tokens, which may span words, are counted whole."""
    added = [token["content"] for token in config.get("added_tokens") or []]
    known: dict[str, int] = {}

    def count_words(texts: list[str]) -> list[int]:
        if len(known) > MEMO_WORDS:
            known.clear()
        whole = [any(token in text for token in added) for text in texts]
        words = [[text] if alone else _SPACED_WORD.findall(text) for text, alone in zip(texts, whole)]
        new = list({word for own in words for word in own if word not in known})
        known.update(zip(new, count(new)))
        return [sum(map(known.__getitem__, own)) for own in words]

    return count_words


def _counter(kind: str, model: bytes) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of texts, without any that mark begin or end."""
    if kind == ".json":
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(model.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def count(texts: list[str]) -> list[int]:
            return [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

        return _by_word(count, json.loads(model)) if _splits_at_words(json.loads(model)) else count
    if kind == ".model":
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(ids) for ids in processor.encode(texts, num_threads=1)]
    raise ValueError(f"no tokenizer library for files of type {kind!r}")


def _batches(texts: list[str]) -> Iterator[list[str]]:
    batch: list[str] = []
    held = 0
    for text in texts:
        if batch and held + len(text) > BATCH_CHARS:
            yield batch
            batch, held = [], 0
        batch.append(text)
        held += len(text)
    if batch:
        yield batch


def _cached(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    try:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], CACHE_SCHEMA)
    return stored.filter(F.col("tokenizer") == tokenizer).groupBy("content").agg(F.first("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, model_path: str, cache: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every document, its text counted whole by the tokenizer
    in ``model_path`` (``.json`` or ``.model``), read on the driver. ``cache`` is the folder
    of the table of counts; it is made if missing."""
    spark = docs.sparkSession
    kind = os.path.splitext(model_path)[1]
    with open(model_path, "rb") as file:
        model = file.read()
    version = hashlib.sha256(kind.encode() + model).hexdigest()
    shared = spark.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(kind, shared.value)
        for batch in batches:
            counts = [n for texts in _batches(batch["text"].to_pylist()) for n in count(texts)]
            yield pa.RecordBatch.from_arrays(
                [batch["content"], pa.array([version] * len(counts), pa.string()), pa.array(counts, pa.int64())],
                ["content", "tokenizer", "n_tokens"],
            )

    text = F.coalesce("text", F.lit(""))
    hashed = docs.select("doc_id", text.alias("text"), F.sha2(text, 256).alias("content"))
    # Copies collapse before the shuffle, and the join then finds texts placed by digest.
    distinct = hashed.groupBy("content").agg(F.first("text").alias("text"))
    misses = distinct.join(_cached(spark, cache, version), "content", "left_anti")
    misses.select("content", "text").mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache)
    rows = hashed.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "content")
    # Stored, so that the join can split the rows of a text that many documents share.
    return rows.join(store(_cached(spark, cache, version)), "content").select("doc_id", "n_bytes", "n_tokens")


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tokens of every document, and whether they exceed a context of 1,024. The cache is
    a new one under the checkpoint folder, so every distinct text is encoded."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    cache = os.path.join(checkpoint_dir(spark), f"token-counts-{uuid.uuid4().hex}")
    counted = count_tokens(documents(spark, source_dir), model, cache)
    return counted.withColumn("over_limit", F.col("n_tokens") > MOST_TOKENS)
