"""Repair of conversations against a plain search. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from orderlens.llm import conversation_repair as repair

SPACE = " \t\n\x0b\x0c\r"


def plain_repair(turns):
    """The report's columns for one conversation's (turn, role, text) in order."""
    blank = duplicate = truncated = 0
    seen, rows = set(), []
    for _, role, text in turns:
        end = text.rstrip(SPACE)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated"
        seen.add((role, text))
        rows.append((role, text, fault))
        blank, duplicate, truncated = (n + (fault == f) for n, f in ((blank, "blank"), (duplicate, "duplicate"), (truncated, "truncated")))

    @lru_cache(None)
    def best(at, last):
        """(cost, edits) of the rest after ``last``, the initial written before."""
        if at == len(rows):
            return {"": (0, ()), "a": (0, ()), "u": (5, (("I", "assistant", ""),)), "s": (10, (("I", "user", ""), ("I", "assistant", "")))}[last]
        role, text, fault = rows[at]
        then = "assistant" if last == "u" else "user"
        choices = [(2, ("D", None, None), best(at + 1, last))]
        if fault not in ("blank", "duplicate"):
            extra = 5 * (fault == "truncated")
            if role[:1] == then[0] or (role[:1] == "s" and not last):
                choices.append((extra, ("K", role, text), best(at + 1, role[0])))
            choices.append((extra + 1, ("R", then, text), best(at + 1, then[0])))
        found = [(cost + rest[0], (edit, *rest[1])) for cost, edit, rest in choices]
        cost, rest = inserted(at, then[0])
        found.append((cost + 5, (("I", then, ""), *rest)))
        return min(found, key=lambda c: (c[0], "".join(e[0] for e in c[1])))

    def inserted(at, last):
        """As ``best`` after an insertion, where a further one never pays."""
        role, text, fault = rows[at]
        then = "assistant" if last == "u" else "user"
        choices = []
        if fault not in ("blank", "duplicate"):
            extra = 5 * (fault == "truncated")
            if role[:1] == then[0]:
                choices.append((extra, ("K", role, text), best(at + 1, then[0])))
            choices.append((extra + 1, ("R", then, text), best(at + 1, then[0])))
        choices.append((2, ("D", None, None), best(at + 1, last)))
        return min(((c + r[0], (e, *r[1])) for c, e, r in choices), key=lambda c: (c[0], "".join(e[0] for e in c[1])))

    cost, edits = best(0, "")
    text = "\n".join(f"{role}:{text}" for edit, role, text in edits if edit != "D")
    numbers = {t for t, *_ in turns if t is not None}
    initials = [role[:1] for _, role, _ in turns]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, blank, duplicate, truncated,
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost, "".join(e[0] for e in edits), hashlib.sha256(text.encode()).hexdigest(),
    )


def conversations(count, seed):
    rng = random.Random(seed)
    rows = []
    for conv_id in range(count):
        for turn in range(rng.randint(1, 9)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = rng.choice(["Yes.", "No", "What?", "", " \n", None, f"Line {turn}.", "é!", f"cut off {turn}", "ok. \t"])
            for _ in range(rng.choice([1, 1, 1, 2, 3])):
                rows.append((conv_id, None if rng.random() < 0.05 else turn * rng.choice([1, 1, 2]), role, text))
    return rows


@pytest.mark.parametrize("parts", [1, 5])
def test_report_matches_a_plain_search(spark, parts):
    rows = [*conversations(300, parts), (None, 1, "user", "No id?")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").withColumn("audit", F.lit(1))
    ids = turns.select("conv_id").union(spark.createDataFrame([(9999,)], "conv_id int"))
    found = {r["conv_id"]: tuple(r)[1:] for r in repair.repair_report(turns.repartition(parts), ids).collect()}
    groups = {9999: []}
    for conv_id, turn, role, text in rows:
        groups.setdefault(conv_id, []).append((turn, " " if role is None else role, " " if text is None else text))
    assert len(found) == len(groups)
    for conv_id, of in groups.items():
        of.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2].encode()[:40], hashlib.sha256(r[2].encode()).digest()))
        assert found[conv_id] == plain_repair(of), of


def test_long_conversation_passes_in_parts(spark):
    """A conversation of 30,000 turns spans many batches."""
    ids = spark.range(30_000)
    said = F.concat(F.lit("Turn "), "id", F.lit("."))
    role = F.when(F.col("id") % 2 == 0, "user").otherwise("assistant")
    turns = ids.select(F.lit("a").alias("conv_id"), F.col("id").alias("turn"), role.alias("role"), said.alias("text"))
    row = repair.repair_report(turns.unionByName(turns.filter("turn = 7")), turns).first()
    text = "\n".join(f"{('user', 'assistant')[i % 2]}:Turn {i}." for i in range(30_000))
    assert (row["cost"], row["duplicate"], row["audit"]) == (2, 1, "K" * 8 + "D" + "K" * 29_992)
    assert row["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id string, turn long, role string, text string")
    assert repair.repair_report(turns, turns).count() == 0
