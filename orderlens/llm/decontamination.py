"""Finding benchmark passages in documents with an Aho-Corasick automaton.

The automaton holds every window of ten consecutive words of the benchmark's items, in
normalised form: A-Z in lower case, every run of ASCII characters other than letters and
digits as one space. Each document is normalised the same way and scanned once; the
matches' offsets are mapped back to its words and to its original text.

The benchmark's texts go to every task, in parts of ``PART_BYTES``. An automaton takes about
500 bytes a byte of text; where the benchmark exceeds ``AUTOMATON_BYTES``, a task uses several
automata in turn on each batch of documents. It holds one part and one automaton at a time, so
its memory stays bounded however large the benchmark is. Longer items are cut into pieces that
overlap, so that no window is lost.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.text import benchmark, documents

WINDOW_WORDS = 10
AUTOMATON_BYTES = 256 << 10
PART_BYTES = 64 << 20

# ASCII letters and digits in lower case, other ASCII characters as a space. Bytes from 128
# on belong to characters outside ASCII, which are all part of words.
_NORMAL = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in bytes(range(256)).lower())
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

_FOUND = pa.struct([
    ("n_words", pa.int64()),
    ("n_hit", pa.int64()),
    ("items", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
])
FOUND = "struct<n_words:long,n_hit:long,items:array<string>,spans:array<struct<start:long,end:long>>>"

Item = tuple[str | None, bytes | None]


def _words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_NORMAL).split()


def _normal(words: list[bytes]) -> str:
    """The words with a space before, between and after them, one character a byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1") if words else " "


def automaton(items: list[Item], width: int = WINDOW_WORDS) -> ahocorasick.Automaton:
    """Every window of ``width`` words of the items, with its length in words and the ids of
    the items that contain it. An item with fewer words is one window."""
    windows: dict[str, tuple[int, set[str]]] = {}
    for name, text in items:
        words = _words(text)
        for i in range(max(1, len(words) - width + 1) if words else 0):
            own = words[i : i + width]
            names = windows.setdefault(_normal(own), (len(own), set()))[1]
            if name is not None:
                names.add(name)
    found = ahocorasick.Automaton()
    for window, of in windows.items():
        found.add_word(window, of)
    found.make_automaton()
    return found


class ScannedText:
    """A text and what the automata have found in it so far."""

    def __init__(self, text: bytes | None) -> None:
        self.text, words = text, _words(text)
        self.n_words, self.normal = len(words), _normal(words)
        self.turns: list[tuple[int, int]] = []
        self.items: set[str] = set()

    def scan(self, windows: ahocorasick.Automaton) -> None:
        matches = list(windows.iter(self.normal)) if len(windows) else []
        if matches:
            spaces = np.flatnonzero(np.frombuffer(self.normal.encode("latin-1"), np.uint8) == 32)
            for end, (width, names) in matches:
                last = int(np.searchsorted(spaces, end))
                self.turns.append((last - width, last))
                self.items |= names

    def found(self) -> dict:
        """Its words, how many of them lie in a window, the items these windows belong to,
        and the passages as code point offsets into the original text, end exclusive."""
        if not self.turns:
            return {"n_words": self.n_words, "n_hit": 0, "items": [], "spans": []}
        edges = np.zeros(self.n_words + 1, np.int64)
        for first, end in self.turns:
            edges[first] += 1
            edges[end] -= 1
        hit = np.cumsum(edges) > 0
        runs = np.flatnonzero(np.diff(np.r_[False, hit])).reshape(-1, 2).tolist()
        places = [m.span() for m in _WORD.finditer(self.text.decode())]
        return {
            "n_words": self.n_words,
            "n_hit": int(hit.sum()),
            "items": sorted(self.items),
            "spans": [{"start": places[a][0], "end": places[b - 1][1]} for a, b in runs],
        }


def _blocks(items: list[Item], size: int) -> list[list[Item]]:
    blocks: list[list[Item]] = [[]]
    held = 0
    for item in items:
        length = len(item[1] or b"")
        if held and held + length > size:
            blocks.append([])
            held = 0
        blocks[-1].append(item)
        held += length
    return blocks


def _pieces(item: Item, size: int, width: int) -> Iterator[Item]:
    """The item, or pieces of about ``size`` bytes that together have the same windows."""
    name, text = item
    if len(text or b"") <= size:
        yield item
        return
    words = _words(text)
    first = held = 0
    for i in range(max(1, len(words) - width + 1) if words else 0):
        held += len(words[i]) + 1
        if held >= size:
            yield name, b" ".join(words[first : i + width])
            first, held = i + 1, 0
    if held:
        yield name, b" ".join(words[first:])


def _parts(items: Iterable[Item], size: int) -> Iterator[list[Item]]:
    """The items in lists of about ``size`` bytes, at least one list."""
    part: list[Item] = []
    held = done = 0
    for item in items:
        part.append(item)
        held += len(item[1] or b"")
        if held >= size:
            yield part
            part, held, done = [], 0, done + 1
    if part or not done:
        yield part


def _read(part: Broadcast) -> list[list[Item]]:
    """The part's value, which ``part`` itself would keep in memory beside the others'."""
    path = getattr(part, "_path", None)
    return part.load_from_path(path) if path else part.value


def passages_in(
    text: Column, items: DataFrame, width: int = WINDOW_WORDS, block_bytes: int = AUTOMATON_BYTES, part_bytes: int = PART_BYTES
) -> Column:
    """A struct column with what :meth:`ScannedText.found` tells of ``text``: ``n_words``,
    ``n_hit``, ``items`` (ids as strings, sorted) and ``spans``.

    ``items`` has ``item_id`` and ``text``. Null texts have no words. An item without an
    id marks words but is not listed; rows that share an id count as one item."""
    context = items.sparkSession.sparkContext
    rows = items.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator()
    pieces = (piece for r in rows for piece in _pieces((r[0], None if r[1] is None else bytes(r[1])), block_bytes, width))
    parts = [context.broadcast(_blocks(part, block_bytes)) for part in _parts(pieces, part_bytes)]

    @F.arrow_udf(FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        blocks = _read(parts[0]) if len(parts) == 1 else []
        only = automaton(blocks[0], width) if len(blocks) == 1 else None
        for texts in batches:
            scanned = [ScannedText(t) for t in texts.to_pylist()]
            for block in blocks or (block for part in parts for block in _read(part)):
                windows = only or automaton(block, width)
                for one in scanned:
                    one.scan(windows)
            yield pa.array([one.found() for one in scanned], _FOUND)

    return find(text.cast("binary"))


def without_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents without a benchmark passage, all their columns unchanged."""
    rows = docs.select(F.struct("*").alias("row"), F.col("text"))
    return rows.filter(passages_in(F.col("text"), items)["n_hit"] == 0).select("row.*")


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    found = documents(spark, source_dir).select(
        "doc_id", passages_in(F.col("text"), benchmark(spark, source_dir)).alias("found")
    )
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
        "found.spans",
    )
