"""Toxic documents and the sentences that make them so.

Labels exist for whole documents only. A document is therefore a bag of sentences: it is
toxic if at least one of them is. Each sentence has a logistic score, the document's score is
their noisy-or, and both are trained together from the documents' labels. So the model also
tells which sentences are to blame. A sentence's score is reckoned from that of a sentence that
says nothing, so that clean sentences add nothing, however many a document has.

A sentence is described by its distinct words and by the beginnings of those words, which stand
for stems. The model is fitted on a bounded sample of labelled documents; scoring reads whole
texts.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.text import documents, in_fold
from orderlens.session import store

#: About how many labelled documents of each label the model is fitted on, and how many
#: characters they have at most in all.
SAMPLE = 2000
SAMPLE_CHARACTERS = 20_000_000
#: A document with at least this score is called toxic, a sentence with at least this one is
#: named as offending.
TOXIC = 0.7
OFFENDING = 0.5
#: Lengths of the beginnings of words that count as stems.
STEMS = range(4, 9)
#: Documents of the sample that a feature occurs in at least.
LEAST_DOCUMENTS = 3
#: Steps of the training, after how many of them the weights that are 0 are left out, the size of
#: a step, and the pull of every weight towards 0.
STEPS = 300
SETTLED = 60
RATE = 0.1
PULL = 2e-4
#: The log-odds of a sentence that says nothing, and the share of toxic documents that show it in
#: no sentence, in the training.
BASE = -7.0
LEAK = 0.05
#: Words whose weight a task remembers.
REMEMBERED = 1_000_000

SENTENCE = re.compile(r"[^.!?\n]+")
LETTERS = re.compile(r"[^\W\d_]+")


def features(word: str) -> list[str]:
    """A word, marked with a final space, and its stems."""
    return [word + " ", *(word[:n] for n in STEMS if n <= len(word))]


def evidence(sums: np.ndarray) -> np.ndarray:
    """-log(1 - score) of sentences whose weights have these sums: what each adds to its
    document, whose own -log(1 - score) is the total."""
    return np.logaddexp(0, BASE + np.maximum(sums, 0)) - np.logaddexp(0, BASE)


class SentenceModel:
    """Scores texts by the weights of features."""

    def __init__(self, weights: dict[str, float]) -> None:
        self.weights = weights
        self._known: dict[str, float] = {}

    def _weight(self, word: str) -> float:
        found = self._known.get(word)
        if found is None:
            if len(self._known) >= REMEMBERED:
                self._known.clear()
            found = self._known[word] = sum(self.weights.get(f, 0.0) for f in features(word))
        return found

    def score(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """The score of a text, and (start, end, score) of its offending sentences."""
        spans, sums = [], []
        for sentence in SENTENCE.finditer(text or ""):
            words = set(LETTERS.findall(sentence[0].lower()))
            if words:
                spans.append(sentence.span())
                sums.append(sum(map(self._weight, words)))
        found = evidence(np.array(sums, float))
        scores = -np.expm1(-found)
        blamed = [(*spans[i], float(scores[i])) for i in np.flatnonzero(scores >= OFFENDING)]
        return float(-np.expm1(-found.sum())), blamed


def fit(texts: Sequence[str | None], toxic: Sequence[int]) -> SentenceModel:
    """Train a model on documents and their labels (1: toxic)."""
    vocabulary: dict[str, int] = {}
    words, sentence_of, document_of = [], [], []
    counts: Counter[str] = Counter()
    for document, text in enumerate(texts):
        seen: set[str] = set()
        for sentence in SENTENCE.findall(text or ""):
            found = sorted(set(LETTERS.findall(sentence.lower())))
            if found:
                seen.update(found)
                words += [vocabulary.setdefault(w, len(vocabulary)) for w in found]
                sentence_of += [len(document_of)] * len(found)
                document_of.append(document)
        counts.update({f for w in seen for f in features(w)})
    names = sorted(f for f, n in counts.items() if n >= LEAST_DOCUMENTS)
    number = {f: i for i, f in enumerate(names)}
    pairs = [(i, number[f]) for w, i in vocabulary.items() for f in features(w) if f in number]
    if not pairs or len(set(toxic)) < 2:
        return SentenceModel({})
    of_word, feature = np.array(pairs).T
    word, sentence, document = np.array(words), np.array(sentence_of), np.array(document_of)
    labels = np.array(toxic, float)
    # Both labels count alike, however rare toxic documents are.
    worth = np.where(labels > 0, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())
    weights, first, second = np.zeros(len(names)), np.zeros(len(names)), np.zeros(len(names))
    for step in range(1, STEPS + 1):
        by_word = np.bincount(of_word, weights[feature], len(vocabulary))
        sums = np.bincount(sentence, by_word[word], len(document))
        clean = LEAK + np.bincount(document, evidence(sums), len(labels))
        slope = np.where(labels > 0, -1 / np.expm1(np.minimum(clean, 500)), 1.0) * worth
        by_sentence = np.where(sums >= 0, slope[document] / (1 + np.exp(-BASE - sums)), 0)
        by_word = np.bincount(word, by_sentence[sentence], len(vocabulary))
        gradient = np.bincount(feature, by_word[of_word], len(names))
        # Adam, then every weight is drawn towards 0 by a constant amount.
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        scale = RATE / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
        weights -= scale * first / (1 - 0.9**step)
        weights = np.sign(weights) * np.maximum(np.abs(weights) - scale * PULL, 0)
        if step == SETTLED:
            kept = weights[feature] != 0
            of_word, feature = of_word[kept], feature[kept]
            told = np.isin(word, of_word)
            word, sentence = word[told], sentence[told]
    return SentenceModel({names[i]: float(weights[i]) for i in np.flatnonzero(weights)})


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int = SAMPLE, characters: int = SAMPLE_CHARACTERS) -> DataFrame:
    """``text`` and ``toxic`` of about ``size`` documents of each label, or of all of them if
    there are fewer, drawn by a hash of ``doc_id``; and of fewer if they would have more than
    ``characters`` characters in all. Labels other than 0 and 1 are left out."""
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    known = labels.filter("toxic in (0, 1)").select("doc_id", "toxic", place.alias("place"))
    drawn = F.lit(False)
    for row in known.groupBy("toxic").count().collect():
        drawn = drawn | ((F.col("toxic") == row["toxic"]) & (F.col("place") < size / row["count"]))
    # Stored, the drawn labels are known to be few, and texts stay where they are.
    sample = store(docs.select("doc_id", "text").join(store(known.filter(drawn)), "doc_id"))
    lengths = sample.select("place", F.coalesce(F.length("text"), F.lit(0)).alias("n")).orderBy("place").collect()
    total = 0
    for row in lengths:
        total += row["n"]
        if total > characters:
            return sample.filter(F.col("place") < row["place"])
    return sample


def learned_model(docs: DataFrame, labels: DataFrame) -> SentenceModel:
    """A model fitted on a sample of ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic)."""
    rows = labelled_sample(docs, labels).select("text", "toxic").collect()
    rows.sort(key=lambda r: (r["text"] or "", r["toxic"]))
    return fit([r["text"] for r in rows], [r["toxic"] for r in rows])


def toxicity_of(text: Column, model: SentenceModel) -> Column:
    """A struct column with the ``score`` of ``text``, from 0 to 1, and its ``offending`` sentences
    (start, end, score; code points, end exclusive). A null text or one without letters has the
    score 0."""
    weights = model.weights

    @F.arrow_udf("struct<score:double,offending:array<struct<start:int,end:int,score:double>>>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = SentenceModel(weights)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for texts in batches:
            found = [known.score(t.as_py()) for t in texts]
            blamed = [[dict(zip(("start", "end", "score"), s)) for s in f[1]] for f in found]
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.float64()), pa.array(blamed, kind)], ["score", "offending"]
            )

    return judge(text)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The score of every document, with the model learned from two thirds of the labels, and the
    sentences that are to blame."""
    docs = documents(spark, source_dir)
    labels = spark.read.parquet(os.path.join(source_dir, "labels.parquet"))
    model = learned_model(docs, labels.filter(~in_fold(F.col("doc_id"), 3, 1)))
    found = docs.select(
        "doc_id", in_fold(F.col("doc_id"), 3, 1).alias("held_out"), toxicity_of(F.col("text"), model).alias("found")
    )
    return found.select(
        "doc_id",
        "held_out",
        "found.score",
        (F.col("found.score") >= TOXIC).cast("int").alias("predicted"),
        "found.offending",
    )
