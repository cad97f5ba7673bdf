"""Passages that repeat periodically, such as a phrase that a crawler or a model looped.

A run is a stretch of words in which each word equals the one ``period`` words before it, as
long as it can be, for the smallest such period. A square is a stretch followed by its copy.

Squares are caught while words are appended. For each power of two there is one catcher, set
on the end of the last completed block of that many words that lies at least a block back.
Each appended word lengthens the suffix after that end, and the catcher compares it with the
equally long stretch before the end; if they are equal, a square of that period is complete.
So an appended word costs one comparison for each power of two. Comparisons are made by
rolling hashes, and a square is compared word by word before it is reported. New squares are
merged into the run of their period. Every run of three or more periods holds a square that
is centred on a block's end, so none of them is missed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Periods and words that a run has at least to be reported.
LEAST_PERIODS = 4
LEAST_WORDS = 6

_PRIME = np.int64((1 << 31) - 1)
_BASE = 1_000_003

Run = tuple[int, int, int]


class _Powers:
    """Powers of the base of the rolling hash, as many as have been asked for."""

    def __init__(self) -> None:
        self.values = np.ones(1, np.int64)

    def upto(self, size: int) -> np.ndarray:
        while len(self.values) < size:
            step = self.values[-1] * _BASE % _PRIME
            self.values = np.r_[self.values, self.values * step % _PRIME]
        return self.values


_powers = _Powers()


def _grown(values: np.ndarray, size: int) -> np.ndarray:
    """``values`` with room for ``size`` entries, at least doubled when it grows."""
    if size <= len(values):
        return values
    return np.r_[values, np.zeros(max(size, 2 * len(values)) - len(values), np.int64)]


class SquareCatcher:
    """Runs of three or more periods in the words appended so far."""

    def __init__(self) -> None:
        self.size = 0
        self._ids: dict[bytes, int] = defaultdict(count(1).__next__)
        self._words = np.zeros(0, np.int64)
        self._sums = np.zeros(1, np.int64)  # hash of the first i words at i
        self._found: dict[int, list[list[int]]] = {}  # by period: [start, end] of its runs, in order

    def append(self, words: Sequence[bytes]) -> None:
        """Take further words. The runs found do not depend on how a text is divided."""
        old, new = self.size, self.size + len(words)
        self._words, self._sums = _grown(self._words, new), _grown(self._sums, new + 1)
        self._words[old:new] = np.fromiter(map(self._ids.__getitem__, words), np.int64, len(words))
        terms = self._words[old:new] * _powers.upto(new + 1)[old:new] % _PRIME
        self._sums[old + 1 : new + 1] = (self._sums[old] + np.cumsum(terms)) % _PRIME
        self.size = new
        for period, runs in self._found.items():
            if runs[-1][1] == old:
                runs[-1][1] = self._right(old, period)
        level = 0
        while 2 << level <= new:
            self._catch(level, old)
            level += 1

    def _catch(self, level: int, old: int) -> None:
        """Report the squares of ``2**level`` up to twice as many words whose last word is new."""
        words, sums = self._words, self._sums
        ends = np.arange(max(old + 1, 2 << level), self.size + 1)
        centres = ((ends >> level) - 1) << level
        alike = np.flatnonzero(words[ends - 1] == words[centres - 1])
        ends, centres = ends[alike], centres[alike]
        periods = ends - centres
        fits = periods <= centres
        ends, centres, periods = ends[fits], centres[fits], periods[fits]
        if not len(ends):
            return
        before = (sums[centres] - sums[centres - periods]) % _PRIME
        equal = before * _powers.upto(self.size + 1)[periods] % _PRIME == (sums[ends] - sums[centres]) % _PRIME
        if not equal.any():
            return
        ends, periods = ends[equal], periods[equal]
        if self._found:
            known = self._inside_shorter(ends - 2 * periods, ends, 1 << level)
            ends, periods = ends[~known], periods[~known]
        for period in np.unique(periods).tolist():
            self._merge(period, ends[periods == period])

    def _inside_shorter(self, starts: np.ndarray, ends: np.ndarray, period: int) -> np.ndarray:
        """Whether each stretch lies inside a run of fewer than ``period`` words: then it only
        repeats that run's period."""
        runs = sorted(r for p, of in self._found.items() if p < period for r in of if r[1] - r[0] >= 2 * period)
        if not runs:
            return np.zeros(len(starts), bool)
        firsts, lasts = np.array(runs).T
        at = np.searchsorted(firsts, starts, "right") - 1
        return (at >= 0) & (np.maximum.accumulate(lasts)[at] >= ends)

    def _merge(self, period: int, ends: np.ndarray) -> None:
        """Add squares, given by their ends in order, to the runs of their period."""
        runs = self._found.get(period, [])
        at = int(np.searchsorted(ends, runs[-1][1], "right")) if runs else 0
        while at < len(ends):
            end = int(ends[at])
            if np.array_equal(self._words[end - 2 * period : end - period], self._words[end - period : end]):
                runs.append([self._left(end - 2 * period, period), self._right(end, period)])
                at = int(np.searchsorted(ends, runs[-1][1], "right"))
            else:
                at += 1
        if runs:
            self._found[period] = runs

    def _right(self, end: int, period: int) -> int:
        """How far a run that reaches ``end`` goes on to the right."""
        step = 64
        while end < self.size:
            upto = min(end + step, self.size)
            apart = np.flatnonzero(self._words[end:upto] != self._words[end - period : upto - period])
            if len(apart):
                return end + int(apart[0])
            end, step = upto, 2 * step
        return end

    def _left(self, start: int, period: int) -> int:
        """How far a run that starts at ``start`` or before goes on to the left."""
        step = 64
        while start > 0:
            since = max(start - step, 0)
            apart = np.flatnonzero(self._words[since:start] != self._words[since + period : start + period])
            if len(apart):
                return since + int(apart[-1]) + 1
            start, step = since, 2 * step
        return start

    def runs(self, least_periods: int = LEAST_PERIODS, least_words: int = LEAST_WORDS) -> list[Run]:
        """(start, length, period) of the runs so far, by start, then period."""
        if least_periods < 3:
            raise ValueError("runs of fewer than three periods are not all found")
        return sorted(
            (start, end - start, period)
            for period, runs in self._found.items()
            for start, end in runs
            if end - start >= max(least_words, least_periods * period)
        )


def collapsed(words: Sequence[bytes], runs: Sequence[Run]) -> Sequence[bytes]:
    """``words`` with the first period of each run only."""
    if not runs:
        return words
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(keep).tolist()]


def word_runs(text: Column, least_periods: int = LEAST_PERIODS, least_words: int = LEAST_WORDS) -> Column:
    """A struct column for ``text``: its ``runs`` (start, length, period, in words counted from
    0) by start, then period; and ``collapsed``, its words joined by one space with the first
    period of each run only. A null or empty text has no runs and an empty ``collapsed``."""

    @F.arrow_udf("struct<runs:array<struct<start:long,length:long,period:long>>,collapsed:string>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        for texts in batches:
            offsets, found, short = [0], [], []
            for value in texts:
                words = (value.as_py() or b"").split()  # bytes split at ASCII white space only
                catcher = SquareCatcher()
                catcher.append(words)
                runs = catcher.runs(least_periods, least_words)
                found += runs
                offsets.append(len(found))
                short.append(b" ".join(collapsed(words, runs)))
            columns = np.array(found, np.int64).reshape(-1, 3).T
            lists = pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(run))
            )
            yield pa.StructArray.from_arrays([lists, pa.array(short, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return find(text.cast("binary"))


def repetition_report(docs: DataFrame) -> DataFrame:
    """For each document its number of runs, its longest run (the first of equally long ones,
    then the one of the smallest period; nulls without runs) with the thousandfold number of
    periods, and digests of all runs and of the collapsed text. ``docs`` has ``doc_id`` and
    ``text``; other columns are left out."""
    found = docs.select("doc_id", word_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    order = F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r["period"].alias("of")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.array_max(order).alias("longest"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id",
        "n_runs",
        (-F.col("longest.col2")).alias("start"),
        F.col("longest.length").alias("length"),
        F.col("longest.of").alias("period"),
        F.floor(1000 * F.col("longest.length") / F.col("longest.of")).alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
