"""Near-duplicate documents by SimHash, linked with a binary trie self-join.

A text's 64-bit fingerprint takes, for every bit, the majority of its shingles' hashes.
Fingerprints that differ in few bits are found by walking a binary trie against itself:
a pair of nodes carries the number of bits in which their prefixes differ, goes on to the
four pairs of their children, and is dropped as soon as that number exceeds the budget.

To spread the walk over a cluster, each fingerprint enters ``max_bits + 1`` tries, each
starting at another of as many disjoint blocks of bits. Two fingerprints within the budget
agree on at least one block, so in that trie they hang below the same node: tasks receive
whole nodes and never need each other's. Equal fingerprints enter once, so a text copied a
million times costs as much as a text seen once. Of each node's links a task returns only
a spanning forest, and node pairs that are already connected are not walked again, so a
large family of near copies doesn't yield all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.text import documents
from orderlens.operators.graph import connected_components
from orderlens.session import store

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Node pairs with at most this many leaf pairs are compared leaf by leaf.
SMALL_PAIR = 64
#: Leaf pairs compared, and trie rows held, at a time.
CHUNK = 1 << 20


def fingerprint(text: bytes | None, width: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text as an unsigned integer: lower-cased (A-Z), words split at
    ASCII white space, ``width`` words to a shingle. A text of fewer words is one shingle,
    a text without words has fingerprint 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(width, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64, len(words) - width + 1
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CHUNK):
        octets = hashes[at : at + CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every document, the fingerprint as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        values = np.fromiter((fingerprint(t, width) for t in texts.to_pylist()), np.uint64, len(texts))
        return pa.array(values.view(np.int64))

    return docs.select("doc_id", of(F.col("text").cast("binary")).alias("fingerprint"))


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a[i]`` and ``b[i]``; ``root`` names each member's least one."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(up := root[root], root):
            root[:] = up


def _leaf_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (i, j) below the node pairs (from, to, from, to)."""
    a, a_end, b, b_end = pairs.T[:4]
    wide, n = b_end - b, (a_end - a) * (b_end - b)
    which = np.repeat(np.arange(len(n)), n)
    k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    i, j = a[which] + k // wide[which], b[which] + k % wide[which]
    return i[i < j], j[i < j]


def trie_links(keys: np.ndarray, shared: int, max_bits: int) -> np.ndarray:
    """Connect the sorted distinct ``keys`` (unsigned 64-bit) that agree on their first
    ``shared`` bits and differ in at most ``max_bits`` others. Returns for each key the
    position of the least key that it is connected with."""
    root = np.arange(len(keys))
    top = keys >> np.uint64(64 - shared)
    cuts = np.concatenate(([0], np.flatnonzero(top[1:] != top[:-1]) + 1, [len(keys)]))
    nodes = np.stack([cuts[:-1], cuts[1:], cuts[:-1], cuts[1:], np.zeros(len(cuts) - 1, np.int64)], axis=1)
    todo = [(shared, nodes[nodes[:, 1] - nodes[:, 0] > 1])]
    while todo:
        depth, pairs = todo.pop()
        # Leave out pairs whose leaves all hang together already.
        changes = np.concatenate(([0], np.cumsum(root[1:] != root[:-1])))
        a, a_end, b, b_end, _ = pairs.T
        joined = (changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1]) & (root[a] == root[b])
        pairs = pairs[~joined]
        leaves = (pairs[:, 1] - pairs[:, 0]) * (pairs[:, 3] - pairs[:, 2])
        small = leaves <= SMALL_PAIR
        i, j = _leaf_pairs(pairs[small])
        near = np.bitwise_count(keys[i] ^ keys[j]) <= max_bits
        _merge(root, i[near], j[near])
        pairs = pairs[~small]
        if not len(pairs):
            continue
        # Cut every node where its next bit turns to 1.
        a, a_end, b, b_end, differing = pairs.T
        bit = np.uint64(1) << np.uint64(63 - depth)
        prefix = ~((bit << np.uint64(1)) - np.uint64(1))
        a_cut = np.clip(np.searchsorted(keys, (keys[a] & prefix) | bit), a, a_end)
        b_cut = np.clip(np.searchsorted(keys, (keys[b] & prefix) | bit), b, b_end)
        children = np.concatenate([
            np.stack([a, a_cut, b_cut, b_end, differing + 1], axis=1),
            np.stack([a_cut, a_end, b, b_cut, differing + 1], axis=1)[a != b],
            np.stack([a, a_cut, b, b_cut, differing], axis=1),
            np.stack([a_cut, a_end, b_cut, b_end, differing], axis=1),
        ])
        children = children[
            (children[:, 4] <= max_bits) & (children[:, 0] < children[:, 1]) & (children[:, 2] < children[:, 3])
        ]
        step = CHUNK // SMALL_PAIR
        todo.extend((depth + 1, children[at : at + step]) for at in range(0, len(children), step))
    return root


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (src, dst) that connect every two of the ``distinct`` fingerprints which differ
    in at most ``max_bits`` bits, directly or through others."""
    shared = 64 // (max_bits + 1)

    def turned(by: int):
        value = F.col("fingerprint")
        return value if not by else F.shiftleft(value, by).bitwiseOR(F.shiftrightunsigned(value, 64 - by))

    tries = distinct.select(
        F.explode(F.array(*(
            F.struct(F.lit(i).alias("trie"), turned(i * shared).alias("key")) for i in range(max_bits + 1)
        ))).alias("at")
    ).select("at.trie", "at.key", F.shiftrightunsigned("at.key", 64 - shared).alias("node"))

    def linked(table: pa.Table) -> Iterator[pa.RecordBatch]:
        names, keys = table["trie"].to_numpy(), table["key"].to_numpy().view(np.uint64)
        for trie in np.unique(names):
            own = np.sort(keys[names == trie])
            root = trie_links(own, shared, max_bits)
            by = int(trie) * shared
            back = own if not by else (own >> np.uint64(by)) | (own << np.uint64(64 - by))
            moved = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(back[moved].view(np.int64)), pa.array(back[root[moved]].view(np.int64))], ["src", "dst"]
            )

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) < CHUNK:
                continue
            # Nodes arrive one after another; the last one may go on in the next batch.
            table = pa.Table.from_batches(held)
            last = pa.array(np.r_[False, np.diff(table["node"].to_numpy()) != 0] | np.r_[False, np.diff(table["trie"].to_numpy()) != 0])
            cut = int(np.flatnonzero(last.to_numpy(zero_copy_only=False)).max(initial=0))
            if cut:
                yield from linked(table.slice(0, cut))
                held = table.slice(cut).to_batches()
        if held:
            yield from linked(pa.Table.from_batches(held))

    placed = tries.repartition("trie", "node").sortWithinPartitions("trie", "node")
    return placed.mapInArrow(walk, "src long, dst long")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document: the component is the smallest
    id that can be reached over fingerprints at most ``max_bits`` bits apart.

    Null texts count as empty, and all texts without words share fingerprint 0. Rows that
    repeat an id belong together only if their texts do. Documents without an id are linked
    like others but never name a component; one of them alone gives null.
    """
    prints = store(fingerprints(docs, width))
    distinct = store(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    labels = connected_components(near_links(distinct, max_bits))
    labelled = distinct.join(labels.withColumnRenamed("vertex", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    # Both stored, so that the joins can split a component of many fingerprints and a
    # fingerprint that many documents share.
    least = store(labelled.groupBy("component").agg(F.min("first").alias("component_id")))
    named = store(labelled.join(least, "component").select("fingerprint", "component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_copies(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with the document of the smallest id of each component, all columns unchanged.

    Texts that share an id are told apart, and one without an id stays only if its component has
    no other. Rows that repeat both id and text stay or go together."""

    def named(doc_id: str, text: str) -> Column:
        own = F.col(doc_id)
        return F.struct(own.isNull().alias("unknown"), own.alias("id"), F.xxhash64(text).alias("hash"))

    found = near_duplicates(docs.select(named("doc_id", "text").alias("doc_id"), "text"), width, max_bits)
    gone = store(found.filter("doc_id <> component_id").select(F.col("doc_id").alias("_gone")).distinct())
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(gone, named("row.doc_id", "row.text") == F.col("_gone"), "left_anti").select("row.*")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its component."""
    found = near_duplicates(documents(spark, source_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
