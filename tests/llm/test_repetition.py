"""Periodic runs against a brute-force search. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest

from orderlens.llm import repetition


def plain_runs(words, least_periods=4, least_words=6):
    found = []
    for period in range(1, len(words) // least_periods + 1):
        at = period
        while at < len(words):
            start = at - period
            while at < len(words) and words[at] == words[at - period]:
                at += 1
            run = words[start:at]
            if len(run) >= max(least_words, least_periods * period) and not any(
                run[p:] == run[:-p] for p in range(1, period)
            ):
                found.append((start, len(run), period))
            at += 1
    return sorted(found)


def looped(rng, size, alphabet):
    words = [b"%d" % rng.randrange(alphabet) for _ in range(size)]
    start = rng.randrange(size)
    period = 1 + rng.randrange(max(1, (size - start) // 3))
    words = [words[i if i < start else start + (i - start) % period] for i in range(size)]
    words[rng.randrange(size)] = b"x"
    return words


@pytest.mark.parametrize("alphabet", [1, 2, 3, 5])
def test_all_runs_are_found_however_the_words_arrive(alphabet):
    rng = random.Random(alphabet)
    for _ in range(400):
        words = looped(rng, rng.randint(1, 70), alphabet)
        for pieces in (len(words), 1, 7):
            catcher = repetition.SquareCatcher()
            for at in range(0, len(words), pieces):
                catcher.append(words[at : at + pieces])
            assert catcher.runs(4) == plain_runs(words)
            assert catcher.runs(3) == plain_runs(words, 3)


def test_long_repetitive_texts_take_seconds():
    for words in ([b"a"] * 400_000, ([b"a"] * 9 + [b"b"]) * 40_000, ([b"a"] * 99_999 + [b"b"]) * 4):
        begun = time.perf_counter()
        catcher = repetition.SquareCatcher()
        catcher.append(words)
        assert catcher.runs()[0][0] == 0
        assert time.perf_counter() - begun < 30


def test_report_over_odd_rows(spark):
    phrase = "ring the bell "
    rows = [
        (1, phrase * 5 + "now", "a"), (2, None, None), (3, "", "a"), (4, " \t\n", "a"), (5, " x" * 9, "b"),
        (6, "go " * 6 + "stop\n" * 6, "b"), (7, "go " * 5, "b"), (7, "go " * 5, "b"), (None, "é é é é é é é", "c"),
        (8, phrase * 20_000, "c"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = repetition.repetition_report(docs)
    assert repetition.repetition_report(docs.limit(0)).count() == 0
    expected = []
    for doc_id, text, _ in rows:
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 3)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        expected.append((
            doc_id, len(runs), *(longest or (None,) * 3), longest and 1000 * longest[1] // longest[2],
            hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest(),
            hashlib.sha256(" ".join(w for i, w in enumerate(words) if i not in gone).encode()).hexdigest(),
        ))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
