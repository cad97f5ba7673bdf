"""Whole results of the corpus queries against plain Python, over small tables that hold odd
rows. All texts, credentials among them, are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from orderlens.llm import (
    decontamination, exact_dedup, language_id, line_dedup, mixing, neural_lm, secret_scan, simhash, token_counts, warc,
)

DOCUMENTS = "doc_id long, text string, lang string, source string"
WORDS = "the cat and dog went over hill with their friends saw that it was good on a river".split()
PIECES = [
    "password: ", "Token=", "api_key = '", "APIKEY:\"", "secret", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "deadbeef", "x-y.z/",
    " ", "\n", "'", "\U0001f600", "é", "hunter22", "token:", "=", "KK",
]


@pytest.fixture
def folder(spark, tmp_path):
    """Writes the tables of a source folder and returns its path."""

    def write(documents: list[tuple], items: list[tuple] = ()) -> str:
        spark.createDataFrame(documents, DOCUMENTS).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
        spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
        return str(tmp_path)

    return write


def plain_targets(sizes: dict) -> dict:
    """Targets of sources that weigh 1, 2, 3 in turn, none above three times its size."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights, targets, left = {s: i % 3 + 1 for i, s in enumerate(order)}, {}, float(sum(sizes.values()))
    while len(targets) < len(sizes):
        unit = left / sum(w for s, w in weights.items() if s not in targets)
        full = [s for s in order if s not in targets and weights[s] * unit > 3 * sizes[s]]
        if not full:
            return targets | {s: weights[s] * unit for s in order if s not in targets}
        targets |= {s: 3.0 * sizes[s] for s in full}
        left -= sum(targets[s] for s in full)
    return targets


def test_source_mix(spark, folder):
    rng = random.Random(1)
    sources = ["b", "a", None, "é", "", "Z", "tiny", "empty"]
    shares = [900, 300, 300, 60, 60, 20, 2, 3]
    texts = [(source, rng.randint(0, 60)) for source, n in zip(sources, shares) for _ in range(n)]
    rows = [(i, " w\t" * n if source != "empty" else None, "en", source) for i, (source, n) in enumerate(texts)]
    found = mixing.source_mix(spark, folder([*rows, rows[0]])).collect()
    assert Counter(r["doc_id"] for r in found) == Counter([*range(len(rows)), 0])
    sizes, taken = Counter(), Counter()
    for r in found:
        assert r["size"] == len(re.findall("[^\x20\x09-\x0d]+", rows[r["doc_id"]][1] or "")) and 0 <= r["taken"] <= 3 * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
    targets = plain_targets(sizes)
    for r in found:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(targets[r["source"]])
    assert all(abs(taken[s] - targets[s]) <= 60 for s in sizes)


def plain_words(text: str | None) -> list[str]:
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_passages(spark, folder):
    rng = random.Random(2)
    items = [(i, " ".join(rng.choices(WORDS[:4], k=rng.randint(0, 14)))) for i in range(40)]
    items += [(100, None), (101, "?!"), (7, "Été, 中文"), (102, " ".join(WORDS))]
    rows = []
    for i in range(150):
        parts = [" ".join(rng.choices(WORDS[:5], k=rng.randint(0, 30))), rng.choice(items)[1] or "", rng.choice(["", "ÉTÉ 中文", "Été—中文"])]
        rng.shuffle(parts)
        rows.append((i, rng.choice([" ", ", ", "\n"]).join(parts).title(), None, None))
    rows += [(500, None, None, None), (501, "", None, None), (502, " ".join(WORDS).upper() * 300, None, None)]
    windows: dict[tuple, set[str]] = {}
    for item_id, text in items:
        words = plain_words(text)
        for at in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[at : at + 10]), set()).add(str(item_id))
    expected = {}
    for doc_id, text, *_ in rows:
        words, hit, held = plain_words(text), set(), set()
        for at in range(len(words)):
            for length in range(1, 11):
                ids = windows.get(tuple(words[at : at + length])) if at + length <= len(words) else None
                if ids:
                    hit |= set(range(at, at + length))
                    held |= ids
        digest = hashlib.sha256(",".join(sorted(held)).encode()).hexdigest()
        expected[doc_id] = (len(words), len(hit), len(held), digest, bool(hit))
    found = decontamination.benchmark_passages(spark, folder(rows, items)).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) for r in found} == expected
    assert len(found) == len(rows) and len({e[-1] for e in expected.values()}) == 2


def plain_secrets(text: str | None) -> list[tuple]:
    text, found = text or "", []
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for kind, pattern in enumerate((assign, "AKIA[A-Z0-9]+", "[0-9a-f]+")):
        for m in re.finditer(pattern, text, re.ASCII if kind else 0):
            if len(m[2] if kind == 0 else m[0]) >= (6, 20, 24)[kind]:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_secrets(spark, folder):
    rng = random.Random(3)
    rows = [(i, "".join(rng.choices(PIECES, k=rng.randint(0, 40))), None, None) for i in range(600)]
    rows += [(900, None, None, None), (901, "", None, None), (902, "password=short password=longer1 " * 3000, None, None)]
    found = {r["doc_id"]: r for r in secret_scan.document_secrets(spark, folder(rows)).collect()}
    assert len(found) == len(rows)
    for doc_id, text, *_ in rows:
        base, own = plain_secrets(text), found[doc_id]
        listed = [f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in base]
        assert [own["n_assign"], own["n_access"], own["n_hex"]] == [sum(kind == k for _, kind, _ in base) for k in range(3)], text
        assert own["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest(), text
        assert set(listed) <= set(own["spans"].split(","))


def plain_ranks(texts: list[str]) -> list[str]:
    """The n-grams of the texts, most frequent first; ties by characters, a space before letters
    and shorter ones first."""
    counts: Counter[str] = Counter()
    for text in texts:
        letters = " " + re.sub(r" +", " ", "".join(c if c.isalpha() else " " for c in text.lower())).strip() + " "
        if letters.strip():
            counts.update(letters[i : i + n] for n in (1, 2, 3) for i in range(len(letters) - n + 1) if letters[i : i + n] != " ")
    value = {gram: sum((1 if c == " " else ord(c) + 2) << 21 * i for i, c in enumerate(reversed(gram))) for gram in counts}
    return sorted(counts, key=lambda gram: (-counts[gram], value[gram]))[: language_id.PROFILE]


def test_languages(spark, folder):
    rng = random.Random(4)
    own = {"en": WORDS, "de": "der hund und die katze gingen über den berg weil es gut war".split(), "ru": "кошка и собака шли через мост".split()}
    rows = [(i, " ".join(rng.choices(own[lang], k=rng.randint(1, 12))), lang, None) for i in range(240) for lang in [rng.choice(list(own))]]
    rows += [(900, None, "en", None), (901, "12 !", None, None), (902, "Über, den BERG!", None, None), (903, "δ", None, None)]
    found = language_id.document_languages(spark, folder(rows)).collect()
    held_out = {r["doc_id"]: zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0 for r in found}
    assert all(r["held_out"] == held_out[r["doc_id"]] for r in found)
    profiles = {lang: plain_ranks([t for i, t, of, _ in rows if of == lang and t and not held_out[i]]) for lang in own}
    for r in found:
        text = next(t for i, t, *_ in rows if i == r["doc_id"])
        grams = plain_ranks([text or ""])
        if not grams:
            assert (r["lang_pred"], r["score"]) == ("und", 0)
            continue
        apart = {
            lang: sum(abs(known.index(g) - i) if g in known else language_id.PROFILE for i, g in enumerate(grams)) for lang, known in profiles.items()
        }
        assert apart[r["lang_pred"]] == min(apart.values())
        assert r["score"] == pytest.approx(1 - min(apart.values()) / (language_id.PROFILE * len(grams)))


def test_pipeline_keeps_one_clean_document_of_each_text(spark, folder):
    rng = random.Random(5)
    clean = [(i, " ".join(rng.choices(WORDS, k=80)), "en", "web") for i in range(40)]
    item = " ".join(rng.choices(WORDS, k=12))
    copies = [(100 + i, clean[i][1].replace(" ", "\n"), "en", "web") for i in range(10)]
    near = [(200 + i, clean[i][1].upper(), None, "web") for i in range(10, 20)]
    leaked = [(300 + i, f"{' '.join(rng.choices(WORDS, k=40))} {item} {i}", "en", "web") for i in range(5)]
    without_letters = [(400, None, None, "web"), (401, "", "en", "web"), (402, "12 34", None, "web")]
    source = folder([*clean, *copies, *near, *leaked, *without_letters], [(1, item), (2, None)])
    rows = corpus_pipeline.run(spark, source).collect()
    kept = Counter(r["doc_id"] if r["doc_id"] < 100 else r["doc_id"] % 100 for r in rows)
    # With a single source, the mix takes every document once.
    assert kept == Counter(range(40)) and all(r["copies"] == 1 for r in rows)
    texts = {i: text for i, text, *_ in [*clean, *copies, *near]}
    assert all(r["text"] == texts[r["doc_id"]] for r in rows)


@pytest.mark.parametrize("query", [
    mixing.source_mix, simhash.near_duplicate_documents, decontamination.benchmark_passages, token_counts.document_tokens,
    line_dedup.cleaned_documents, neural_lm.document_scores, secret_scan.document_secrets, language_id.document_languages,
    exact_dedup.exact_copies, corpus_pipeline.run,
], ids=lambda query: f"{query.__module__}.{query.__name__}")
def test_empty_tables_give_empty_results(spark, folder, query):
    assert query(spark, folder([])).collect() == []


def test_no_archived_pages_give_no_records(spark):
    assert warc.derived_records(spark.createDataFrame([], "row long, record binary"), "row").collect() == []
