"""The corpus operators against plain Python on small rows, odd ones included. All texts,
credentials among them, are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from orderlens.llm import (
    decontamination, exact_dedup, language_id, line_dedup, mixing, neural_lm, secret_scan, simhash, token_counts, warc,
)

SCHEMA = "doc_id long, text string, lang string, source string"
ENGLISH = "the cat and the dog went over the hill with their friends and saw that it was good"
GERMAN = "der hund und die katze gingen mit ihren freunden auf den berg und sahen dass es gut war"
ODD = [
    (1, ENGLISH, "en", "a"),
    (2, ENGLISH.replace(" ", "  ") + "\n", "en", "a"),
    (3, GERMAN, "de", "b"),
    (4, None, None, None),
    (5, "", "de", None),
    (6, " \t\n", None, "b"),
    (7, "x", "en", "b"),
    (8, (ENGLISH + "\n") * 3000, "en", "a"),
    (9, GERMAN, "de", "b"),
    (9, GERMAN, "de", "b"),
    (None, "no id " + ENGLISH, "en", "c"),
    (11, "\U0001f600 été 中文 12345", "fr", "é"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(1, GERMAN), (2, None), (None, "x y z")], "item_id long, text string")


def filters(items):
    def known(docs):
        return language_id.in_known_language(docs, language_id.learned_profiles(docs))

    return {
        "languages": known,
        "copies": exact_dedup.without_copies,
        "near copies": simhash.without_near_copies,
        "benchmark": lambda docs: decontamination.without_passages(docs, items),
        "lines": line_dedup.without_repeated_lines,
        "mix": mixing.mixed,
    }


CLASHING = ("row", "digest", "length", "point", "plan", "found", "_gone", "_id", "component_id", "bits", "size", "hash", "n_hit")


@pytest.mark.parametrize("name", ["languages", "copies", "near copies", "benchmark", "lines", "mix"])
def test_filters_keep_other_columns_and_take_empty_tables(spark, odd, items, name):
    docs = odd.select("*", *(F.lit(i).alias(c) for i, c in enumerate(CLASHING)))
    kept = filters(items)[name](docs)
    assert [c for c in kept.columns if c != "copies"] == docs.columns
    rows = kept.collect()
    assert rows and all(r[c] == i for r in rows for i, c in enumerate(CLASHING))
    assert filters(items)[name](docs.limit(0)).count() == 0


def test_exact_copies(odd):
    groups: dict[str, list] = {}
    for doc_id, text, *_ in ODD:
        groups.setdefault(re.sub("[\x20\x09-\x0d]", "", text or ""), []).append((-len(text or ""), doc_id or -1, doc_id))
    expected = sorted(
        (str(doc_id), str(min(group)[2]), len(group), hashlib.sha256(text.encode()).hexdigest())
        for text, group in groups.items() for *_, doc_id in group
    )
    # A filter of 64 cells lets nearly every row through; the result is the same.
    for cells in (None, exact_dedup.FILTER_CELLS, 64):
        rows = exact_dedup.copy_groups(odd, cells).collect()
        assert sorted((str(r["doc_id"]), str(r["keep_id"]), r["group_size"], r["text_sha256"]) for r in rows) == expected
        assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in rows)
        assert exact_dedup.without_copies(odd, cells).count() == len(groups)


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 40 + 1), "en", source) for i in range(3000) for source in [("a", "b", "c", "d")[0 if i % 2 else i % 4]]]
    points = mixing.measured(spark.createDataFrame(rows, SCHEMA)).cache()
    plan = {r["source"]: r for r in mixing.mix_plan(points, mixing.alternating_weights(points)).collect()}
    sizes = {s: r["source_size"] for s, r in plan.items()}
    assert sum(r["target"] for r in plan.values()) == pytest.approx(sum(sizes.values()))
    assert all(r["target"] <= 3 * sizes[s] + 1e-6 for s, r in plan.items())
    taken = Counter()
    for r in points.collect():
        limit = plan[r["source"]]
        taken[r["source"]] += r["size"] * (limit["whole"] + (r["point"] < limit["threshold"]))
    assert all(abs(taken[s] - r["target"]) <= 40 for s, r in plan.items())


def test_smaller_budgets_take_subsets(spark):
    points = mixing.measured(spark.createDataFrame([(i, "a b c", "en", None) for i in range(500)], SCHEMA)).cache()
    budgets = spark.createDataFrame([(None, 300.0), (None, 900.0)], "source string, budget double")
    low, high = (r["threshold"] for r in mixing.hash_thresholds(points, budgets).orderBy("budget").collect())
    assert low < high
    assert [points.filter(F.col("point") < t).count() for t in (low, high)] == [100, 300]


def plain_simhash(text: str) -> int:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    for _, text, *_ in ODD:
        assert simhash.fingerprint(None if text is None else text.encode()) == plain_simhash(text or "")


@pytest.mark.parametrize("spread", [2, 40])
def test_trie_links_all_near_fingerprints(spark, spread):
    random.seed(spread)
    centres = [random.getrandbits(64) for _ in range(30)]
    values = set(centres)
    for centre in centres:
        for _ in range(spread):
            value = centre
            for bit in random.sample(range(64), random.randint(1, 5)):
                value ^= 1 << bit
            values.add(value)
    values = sorted(values)
    label = {v: v for v in values}
    for _ in range(20):
        for i, a in enumerate(values):
            for b in values[:i]:
                if (a ^ b).bit_count() <= 3:
                    label[a] = label[b] = min(label[a], label[b])
    signed = [int(np.uint64(v).astype(np.int64)) for v in values]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    groups = {v: v for v in values}

    def root(v: int) -> int:
        while groups[v] != v:
            v = groups[v]
        return v

    for link in links:
        a, b = (v % (1 << 64) for v in link)
        a, b = root(a), root(b)
        groups[max(a, b)] = min(a, b)
    assert {v: root(v) for v in values} == label


def test_benchmark_passages(items):
    text = "Before, " + GERMAN.upper().replace(" ", "— \n", 0).replace(" ", ", ") + "! After"
    found = decontamination.ScannedText(text.encode())
    for block in ([("1", GERMAN.encode())], [("2", b"unrelated words"), (None, b"before")]):
        found.scan(decontamination.automaton(block))
    result = found.found()
    assert result["items"] == ["1"] and result["n_hit"] == len(GERMAN.split()) + 1
    assert [text[s["start"] : s["end"]].split(",")[-1].strip() for s in result["spans"]] == ["WAR"]
    nine = " ".join(GERMAN.split()[:9])
    short = decontamination.ScannedText(nine.encode())
    short.scan(decontamination.automaton([("1", GERMAN.encode())]))
    assert short.found()["n_hit"] == 0


def test_a_large_benchmark_is_scanned_in_parts(spark, odd):
    texts = [(1, GERMAN), (2, None), (3, ENGLISH), (None, "x"), (4, f"{ENGLISH} {GERMAN} {ENGLISH}"), (5, "")]
    items = spark.createDataFrame(texts, "item_id long, text string")

    def found(**sizes: int) -> list[str]:
        return sorted(str(tuple(r)) for r in odd.select("doc_id", decontamination.passages_in(F.col("text"), items, **sizes)).collect())

    whole = found()
    assert any("'4'" in row for row in whole)
    assert found(block_bytes=60, part_bytes=100) == found(part_bytes=1) == whole


def test_token_counts_and_cache(spark, odd, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    tricky = ["a  b\t c d  e\n\n f", " lead", "trail  ", "it's<|endoftext|> 12 x", "\x1c!\x1d ?", "\r\n a\u0085b"]
    docs = odd.union(spark.createDataFrame([(100 + i, t, None, None) for i, t in enumerate(tricky)], SCHEMA))
    expected = Counter((r["doc_id"], len(tokenizer.encode(r["text"] or "", add_special_tokens=False))) for r in docs.collect())
    cache = str(tmp_path / "cache")
    for _ in range(2):
        rows = token_counts.count_tokens(docs, path, cache).collect()
        assert Counter((r["doc_id"], r["n_tokens"]) for r in rows) == expected
        stored = spark.read.parquet(cache)
        assert stored.count() == stored.select("content").distinct().count()


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_repeated_lines(spark):
    random.seed(1)
    lines = ["", " ", "short", "shirt", "page number 1", "page number 2", "page number 12", "a rather long line of text"]
    for _ in range(60):
        line = random.choice(lines[4:])
        at = random.randrange(len(line) + 1)
        lines.append(line[:at] + random.choice(["", "x"]) + line[at + random.randint(0, 1) :])
    texts = ["\n".join(random.choices(lines, k=12)) for _ in range(12)]
    seen: list[str] = []
    expected = set()
    for doc_id, text in enumerate(texts):
        for number, line in enumerate(text.split("\n")):
            if line.strip():
                near = any(line == s or (min(len(line), len(s)) >= 10 and edits(line, s) <= 1) for s in seen)
                expected |= {(doc_id, number)} if near else set()
                seen.append(line)
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    assert {(r["doc_id"], r["line_no"]) for r in line_dedup.repeated_lines(docs).collect()} == expected


def test_language_model(spark):
    random.seed(2)
    rows = [(i, " ".join(random.choices((ENGLISH if i % 2 else GERMAN).split(), k=30)), None, None) for i in range(400)]
    docs = spark.createDataFrame([*rows, (None, None, None, None), (500, "unseen words", None, None)], SCHEMA)
    counts = neural_lm.word_counts(docs.filter("doc_id < 300")).cache()
    vocab, rare = neural_lm.vocabulary(counts, known_words=20)
    network = neural_lm.fit(docs.filter("doc_id < 300"), vocab)
    before = np.array([[0, 0, 0, 0], [3, 2, 5, 1]])
    for context in before:
        chances = network.log_probabilities(np.tile(context, (network.n, 1)), np.arange(network.n))
        assert np.exp(chances).sum() == pytest.approx(1, abs=1e-4)
    plain = Counter(w for i, text, *_ in rows[:300] for w in [*text.split(), "\n"])
    total = sum(plain.values()) + len(plain) + 1
    found = {r["doc_id"]: r for r in neural_lm.score(docs, vocab, rare, network).collect()}
    for doc_id, text, *_ in [*rows, (None, "", None, None), (500, "unseen words", None, None)]:
        words = [*text.split(), "\n"]
        assert (found[doc_id]["n_tokens"], found[doc_id]["n_known"]) == (len(words), sum(w in plain for w in words))
        assert found[doc_id]["base_score"] == pytest.approx(sum(math.log10((plain[w] + 1) / total) for w in words))
    held_out = [found[i] for i in range(300, 400)]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


def test_training_goes_on_from_the_averaged_network(spark, monkeypatch):
    random.seed(2)
    rows = [(i, " ".join((ENGLISH if i % 2 else GERMAN).split()[i % 7 :]), None, None) for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(8).cache()
    vocab, rare = neural_lm.vocabulary(neural_lm.word_counts(docs).cache())

    def total() -> float:
        return neural_lm.score(docs, vocab, rare, neural_lm.fit(docs, vocab)).agg(F.sum("score")).first()[0]

    whole = total()
    monkeypatch.setattr(neural_lm, "PASSES", 1)
    assert whole > total() + 100


def test_words_of_one_class_depend_on_their_context(spark):
    random.seed(6)
    pairs = [("red", "xating"), ("blue", "yating")] * 200
    rows = [(i, " ".join(f"{a} {b}" for a, b in random.choices(pairs, k=20)), None, None) for i in range(8000)]
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(neural_lm, "WORD_CLASSES", 2)
        vocab, rare = neural_lm.vocabulary(neural_lm.word_counts(docs.selectExpr("concat(text, ' red blue') AS text")).cache())
    places, classes = vocab.classes_of([b"xating", b"yating"])
    assert classes[0] == classes[1]
    network = neural_lm.fit(docs, vocab)
    texts = ["red xating", "red yating", "blue xating", "blue yating"]
    asked = spark.createDataFrame([(i, text, None, None) for i, text in enumerate(texts)], SCHEMA)
    found = {r["doc_id"]: r["score"] for r in neural_lm.score(asked, vocab, rare, network).collect()}
    assert found[0] + found[3] > found[1] + found[2] + 0.1
    # The shares of all words of a class, and of words never seen, sum to one.
    predicted = np.tile(network.predicted(network.vectors(np.array([[3, 2, 4, 1]]))), (2, 1))
    shares = np.exp(network.share_logs(predicted, places, classes, vocab)) * (vocab.counts[places] + 1)
    unseen = np.exp(network.share_logs(predicted[:1], np.array([-1]), classes[:1], vocab))
    assert shares.sum() + unseen.sum() == pytest.approx(1, abs=1e-4)


def test_secrets(spark):
    random.seed(3)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    made_up = ["".join(random.choices(letters, k=40)) for _ in range(40)]
    wordy = [f"TheQuickBrownFoxJumpsOverTheLazyDog{i}AndRunsAwayFromTheDog" for i in range(40)]
    texts = ["PassWord: hunter22 \U0001f600 token=abc secret='0123456789abcdef01234567'", "password: token: abcdefgh", None, "AKIA" + "Z" * 16, "AKIA" + "Z" * 15]
    texts += [f"see {value} there" for value in [*made_up, *wordy]]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    found = {r["doc_id"]: r for r in secret_scan.find_secrets(docs).collect()}
    base = {i: [(f["start"], secret_scan.KINDS[f["kind"]], f["end"]) for f in r["base"]] for i, r in found.items()}
    assert base[0] == [(0, "assign", 18), (31, "assign", 63), (39, "hex", 63)]
    assert base[1] == base[2] == base[4] == [] and base[3] == [(0, "access", 20)]
    added = [bool(found[i]["added"]) for i in range(5, len(texts))]
    assert sum(added[:40]) >= 38 and not any(added[40:])


@pytest.mark.parametrize("letters", ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"])
def test_random_keys_in_one_case(spark, letters):
    random.seed(5)
    # Made-up keys, and words run together with a number.
    keys = ["".join(random.choices(letters + "0123456789", k=40)) for _ in range(40)]
    wordy = [f"thecatandthedogwentoverthehill{i}withtheirfriendsandsawthatitwasgood" for i in range(40)]
    wordy = [value.upper() if letters.isupper() else value for value in wordy]
    docs = spark.createDataFrame([(i, f"see {value} there", None, None) for i, value in enumerate([*keys, *wordy])], SCHEMA)
    found = {r["doc_id"]: bool(r["added"]) for r in secret_scan.find_secrets(docs).collect()}
    assert sum(found[i] for i in range(40)) >= 38 and not any(found[i] for i in range(40, 80))


def test_languages(spark):
    random.seed(4)
    rows = [(i, " ".join(random.choices((ENGLISH if i % 2 else GERMAN).split(), k=20)), "en" if i % 2 else "de", None) for i in range(200)]
    known = language_id.Identifier(language_id.learned_profiles(spark.createDataFrame(rows, SCHEMA)))
    assert all(known.predict(text)[0] == lang for _, text, lang, _ in rows)
    assert [known.predict(text) for text in (None, "", "12 !")] == [("und", 0.0)] * 3


def test_language_sample_is_bounded_and_repeatable(spark):
    rows = [(i, f"text {i}", "en" if i % 100 else "de", None) for i in range(20000)] + [(None, f"text {i}", None, None) for i in range(9)]
    docs = spark.createDataFrame(rows, SCHEMA)
    drawn = [sorted(map(tuple, language_id.labelled_sample(docs.repartition(n), 400).collect())) for n in (2, 5)]
    assert drawn[0] == drawn[1]
    counts = Counter(lang for _, lang in drawn[0])
    assert counts["de"] == 200 and 300 < counts["en"] < 500 and len(counts) == 2


def response(body: bytes, head: str = "Content-Type: text/html; charset=latin-1") -> bytes:
    block = f"HTTP/1.1 200 OK\r\n{head}\r\n\r\n".encode() + body
    return (
        "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://example.com/\r\n"
        f"WARC-Date: 2024-01-01T00:00:00Z\r\nWARC-Payload-Digest: sha1:ABC\r\nContent-Length: {len(block)}\r\n\r\n"
    ).encode() + block + b"\r\n\r\n"


def test_derived_archive_records(spark):
    page = "<title>T &amp; t</title><script>no</script><p>Café<b>s</b><br>two  words</p><a href='/x'>x</a>".encode("latin-1")
    about, text = warc.derive(response(page))
    assert text["block"].decode() == "T & t\nCafés\ntwo words\nx"
    assert b'"links": ["/x"]' in about["block"] and b'"title": "T & t"' in about["block"]
    for record in (about, text):
        assert (record["refers_to"], record["source_digest"]) == ("<urn:uuid:1>", "sha1:ABC")
        head, _, rest = record["record"].partition(b"\r\n\r\n")
        assert rest == record["block"] + b"\r\n\r\n" and f"Content-Length: {len(record['block'])}".encode() in head
    chunked = response(b"5\r\nhello\r\n0\r\n\r\n", "Content-Type: text/plain\r\nTransfer-Encoding: chunked")
    assert warc.derive(chunked)[1]["block"] == b"hello"
    assert len(warc.derive(response(b"\x00\x01", "Content-Type: image/png"))) == 1
    rows = spark.createDataFrame([(1, response(page)), (2, None), (3, b"junk"), (None, b"")], "row long, record binary")
    assert [r["row"] for r in warc.derived_records(rows, "row").collect()] == [1, 1]


@pytest.mark.parametrize("head", [
    "<head><title>Name</title><script>'<div>code'</script><body>",
    "<head><meta charset=utf-8><title>Name</title>",
    "<head><title>Name<body>",
    "<head><title>Name</title></head><body>",
])
def test_text_follows_a_head_that_may_be_open(head):
    assert warc.plain_text(f"<html>{head}<p>First</p><p>Second") == "First\nSecond"


@pytest.mark.parametrize("piece", ["<a ", "<title", "<title>", "<head><title>", "<a href='", "<script ", "<!--", "</"])
def test_a_megabyte_of_damaged_markup_takes_seconds(piece):
    head = b"WARC/1.0\r\nWARC-Type: response\r\n\r\nHTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
    for end in ("", ">"):
        begun = time.perf_counter()
        _, text = warc.derive(head + f"<p>Shown</p>{piece * (1_000_000 // len(piece))}{end}".encode())
        assert text["block"].startswith(b"Shown") and time.perf_counter() - begun < 30


def test_links_and_title():
    page = """<title> A &amp; <b>B </title><a class=x href="/1?a=1&amp;b=2">one</a><a title=">" HREF='two'>2</a><a>no</a><a href=3>3</a><a href="4"""
    page += "<title>other</title>"
    assert (warc.title(page), warc.links(page)) == ("A & <b>B", ["/1?a=1&b=2", "two", "3"])


def test_a_megabyte_without_a_break_is_tested_for_randomness_in_seconds(spark):
    rng = random.Random(5)
    symbols = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    drawn = "".join(rng.choices(symbols, k=1_000_000))
    docs = spark.createDataFrame([(1, f"x {drawn} y"), (2, "aB3" * 300_000)], "doc_id long, text string")
    begun = time.perf_counter()
    added = {r["doc_id"]: [tuple(f) for f in r["added"]] for r in secret_scan.find_secrets(docs).collect()}
    assert added == {1: [(2, 3, 1_000_002)], 2: []} and time.perf_counter() - begun < 60


def test_no_text_is_lost_to_a_shared_or_missing_id(spark):
    rows = [
        (1, "one text about the sea and its many islands\nshared line of some length"), (1, "another text, on trains and their timetables"),
        (1, "another  text, on trains and their timetables"), (None, "a third text without an id of its own\nshared line of some length"),
        (None, "the fourth one, which has no id either"), (2, "the fourth one, which has no id either"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    distinct = {re.sub(r"\s", "", text) for _, text in rows}
    groups = [r for r in exact_dedup.copy_groups(docs).collect() if r["kept"]]
    assert len(groups) == len({r["text_sha256"] for r in groups}) == len(distinct)
    kept = [r["text"] for r in simhash.without_near_copies(docs).collect()]
    assert {re.sub(r"\s", "", text) for text in kept} == distinct
    assert [r["doc_id"] for r in simhash.without_near_copies(docs).filter("text like 'the fourth%'").collect()] == [2]
    lines = [line for r in line_dedup.without_repeated_lines(docs).collect() for line in r["text"].split("\n") if line]
    assert {re.sub(r"\s", "", line) for line in lines} == {re.sub(r"\s", "", line) for _, text in rows for line in text.split("\n")}
    assert len(lines) == 5


def test_filter_grows_with_its_input():
    sizes = [exact_dedup.cells_for(n) for n in (0, 1, 10**6, 10**8, 10**12)]
    assert sizes == [1 << 20, 1 << 20, 1 << 23, 1 << 30, 1 << 31]


def test_the_end_is_counted_however_rare_it_is(spark):
    """In long texts the end is not among the most frequent words."""
    long = " ".join(f"w{i}" for i in range(200)) + " "
    docs = spark.createDataFrame([(i, long * 5) for i in range(8)], "doc_id long, text string")
    vocab, rare = neural_lm.vocabulary(neural_lm.word_counts(docs).cache(), known_words=150)
    assert vocab.class_counts[neural_lm.END_CLASS] == 8 == vocab.counts[vocab.place[neural_lm.END]]
    assert rare.filter(F.col("word") == neural_lm.END).count() == 0
    assert vocab.class_counts.sum() == vocab.n_tokens == 8 * 1001


def test_each_token_is_predicted_from_the_four_before_it():
    rng = np.random.default_rng(3)
    network = neural_lm.Network.new(np.ones(5), n_words=6)
    network.near[:-1] = rng.normal(size=(6, neural_lm.SIZE))
    network.maps[:] = rng.normal(size=network.maps.shape)
    sizes = np.array([1, 40, 3, 1])
    classes, places = rng.integers(0, 5, sizes.sum()), rng.integers(-1, 6, sizes.sum())
    kinds, near, at = neural_lm._streams(classes, places, sizes, end=2)
    found = network.predicted(network.vectors(kinds, near)[None, :-1])[at - neural_lm.CONTEXT]
    expected = []
    for last, size in zip(np.cumsum(sizes), sizes):
        own = [(neural_lm.END_CLASS, 2)] * neural_lm.CONTEXT + list(zip(classes[last - size : last], places[last - size : last]))
        for i in range(size):
            before = own[i : i + neural_lm.CONTEXT][::-1]
            expected.append(sum((network.context[c] + network.near[p]) @ m for (c, p), m in zip(before, network.maps)))
    assert np.allclose(found, expected, atol=1e-4)
