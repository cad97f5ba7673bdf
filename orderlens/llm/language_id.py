"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent n-grams of one to three characters, most frequent first.
Each language has a profile of its labelled texts. A document belongs to the language whose
profile its own is nearest to, by the out-of-place distance: the sum over the document's
n-grams of how far apart they rank in both, with the profile's length for those that the
language's profile lacks.

The language profiles are fitted on a bounded sample of labelled documents. Prediction
reads whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.text import documents, in_fold
from orderlens.session import store

#: N-grams in a profile.
PROFILE = 300
#: About how many labelled documents per language the profiles are fitted on.
SAMPLE = 4000
#: What a text without letters is given.
UNKNOWN = "und"
#: Code points a text is cut into at most when its n-grams are counted.
PIECE = 1 << 22

Profiles = dict[str, np.ndarray]


@lru_cache(1)
def _letters() -> np.ndarray:
    """For each code point 1 if it is no letter, else itself + 2."""
    return np.fromiter((i + 2 if chr(i).isalpha() else 1 for i in range(0x110000)), np.uint64, 0x110000)


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text as integers, and how often each occurs. Upper and lower
    case are alike, and what stands between letters counts as one space, also at both ends."""
    parts = []
    for at in range(0, len(text or ""), PIECE):
        codes = _letters()[np.frombuffer(text[at : at + PIECE].lower().encode("utf-32-le", "replace"), np.uint32)]
        codes = np.r_[np.uint64(1), codes, np.uint64(1)]
        codes = codes[np.r_[True, (codes[1:] != 1) | (codes[:-1] != 1)]]
        if len(codes) < 3:
            continue
        pairs = codes[:-1] << np.uint64(21) | codes[1:]
        triples = pairs[:-1] << np.uint64(21) | codes[2:]
        parts.append(np.unique(np.concatenate([codes[codes != 1], pairs, triples]), return_counts=True))
    if len(parts) == 1:
        return parts[0]
    if not parts:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    grams, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([p[1] for p in parts])).astype(np.int64)


def profile(grams: np.ndarray, counts: np.ndarray, length: int = PROFILE) -> np.ndarray:
    """The ``length`` most frequent n-grams, most frequent first; ties by value."""
    if len(grams) > length:
        enough = counts >= np.partition(counts, -length)[-length]
        grams, counts = grams[enough], counts[enough]
    return grams[np.lexsort((grams, -counts))][:length]


def labelled_sample(docs: DataFrame, size: int = SAMPLE) -> DataFrame:
    """About ``size`` documents (text, lang) of each language, or all of them if there are
    fewer: those whose hashes lie in the first ``size / count`` of all hashes, so reruns agree
    and nothing is sorted. ``docs`` has ``doc_id``, ``text`` and ``lang``; those without a
    language are left out."""
    labelled = docs.filter("lang is not null")
    shares = labelled.groupBy("lang").agg((F.lit(float(size)) / F.count(F.lit(1))).alias("share"))
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / float(1 << 53)
    rows = labelled.select("text", "lang", place.alias("place"))
    # Stored, a row for each language is known to be small, and texts stay where they are.
    return rows.join(store(shares), "lang").filter("place < share").select("text", "lang")


def fit_profiles(sample: DataFrame, length: int = PROFILE) -> Profiles:
    """The profile of each language in ``sample`` (text, lang)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].to_pylist()
            texts = batch["text"].to_pylist()
            for lang in sorted(set(langs)):
                found = [ngrams(t) for t, of in zip(texts, langs) if of == lang]
                grams, place = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([f[1] for f in found]), len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts)],
                    ["lang", "gram", "n"],
                )

    counts = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = counts.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= length).collect()
    by_lang: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: (r["lang"], r["rank"])):
        by_lang.setdefault(r["lang"], []).append(r["gram"])
    return {lang: np.array(grams, np.int64).view(np.uint64) for lang, grams in by_lang.items()}


class Identifier:
    """Compares texts with language profiles."""

    def __init__(self, profiles: Profiles, length: int = PROFILE) -> None:
        self.langs, self.length = sorted(profiles), length
        self.grams = np.unique(np.concatenate([np.empty(0, np.uint64), *profiles.values()]))
        self.ranks = np.full((len(self.grams) + 1, len(self.langs)), -1, np.int64)
        for i, lang in enumerate(self.langs):
            self.ranks[np.searchsorted(self.grams, profiles[lang]), i] = np.arange(len(profiles[lang]))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and a score: 1 if its profile is the text's own, 0 if both
        have nothing in common. ``und`` and 0 for a text without letters."""
        own = profile(*ngrams(text), self.length)
        if not len(own) or not self.langs:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        ranks = self.ranks[np.where(self.grams[at] == own, at, len(self.grams))]
        apart = np.where(ranks < 0, self.length, np.abs(ranks - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(apart.argmin())
        return self.langs[best], 1.0 - float(apart[best]) / (self.length * len(own))


def language_of(text: Column, profiles: Profiles, length: int = PROFILE) -> Column:
    """A struct column with the predicted ``lang`` of ``text`` and its ``score``."""

    @F.arrow_udf("struct<lang:string,score:double>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = Identifier(profiles, length)
        for texts in batches:
            found = [known.predict(t) for t in texts.to_pylist()]
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["lang", "score"],
            )

    return identify(text)


def learned_profiles(docs: DataFrame) -> Profiles:
    """Profiles from the labelled documents outside the held-out fifth."""
    return fit_profiles(labelled_sample(docs.filter(~in_fold(F.col("doc_id"), 5, 0))))


def in_known_language(docs: DataFrame, profiles: Profiles, least_score: float = 0.0) -> DataFrame:
    """The documents that have a language: those with letters whose score exceeds
    ``least_score``, all their columns unchanged."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return rows.filter(language_of(F.col("text"), profiles)["score"] > least_score).select("row.*")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = documents(spark, source_dir)
    found = docs.select(
        "doc_id",
        in_fold(F.col("doc_id"), 5, 0).alias("held_out"),
        language_of(F.col("text"), learned_profiles(docs)).alias("found"),
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
