"""Scoring texts with a log-bilinear neural language model trained here.

The model predicts a token from the four before it. The ``KNOWN_WORDS`` most frequent words have
vectors of their own, as context and as the next word. Each word also belongs to a class: the
most frequent have one to themselves, the others share one with the words of the same ending. A
linear map of the context's vectors (a word's is its class's plus its own) predicts the next
vector. The softmax of its products with all class vectors gives the class's probability; a
word's share of its class is its count plus one, times the exponential of the product with the
word's vector. Rarer words count without that factor, and every class keeps the share of one count
for words that training never saw. So the probabilities of all tokens after a context sum to one.

Training covers every training text. Word counts are gathered over the whole corpus. The
network learns by noise-contrastive estimation: each task fits a copy to its own texts, the
copies are averaged by how many tokens each part has learned from, and the next pass starts
from the average.

Only bounded data goes to the tasks: the network, and the counts of the known words. The counts of rarer words are joined to the documents that contain them.

A text's tokens are its words (A-Z in lower case, split at ASCII white space) and one end. A
null text is empty.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.text import documents, in_fold
from orderlens.session import store

#: Parts of the input that one copy of the network is fitted to at most, where there are more
#: of them than cores.
PARTS = 16
#: Words that get a class of their own, and endings (of two bytes) that do.
WORD_CLASSES, ENDING_CLASSES = 127, 127
SIZE, CONTEXT = 16, 4
NOISE, BATCH, RATE, PASSES = 64, 4096, 0.1, 2
#: Tokens that stand together in a step, so that each context's vectors are moved once.
RUN = 32
#: Tokens of one class that share the words drawn as noise, and how many are drawn for them.
BLOCK, BLOCK_NOISE = 32, 32
#: The rate of the word vectors.
WORD_RATE = 0.05
#: Vectors of a copy of the network that are sent in one row.
SENT = 1024
#: Tokens scored at a time, so that their scores for all classes fit a processor's cache.
SCORED = 512
#: Characters of text that a task splits into tokens at a time, at least one text.
HELD_BYTES = 1 << 20
#: Words of a class whose scores are computed at a time, for as many tokens as above.
SCORED_WORDS = 256
KNOWN_WORDS = 1 << 18
#: Longer words stay out of what is sent to tasks.
KNOWN_BYTES = 64
#: Distinct words a task counts before it passes them on.
COUNTED_WORDS = 1 << 19

# No word contains a line feed.
END = b"\n"
END_CLASS, OTHER_CLASS = 0, 1


def tokens(text: bytes | None) -> list[bytes]:
    return [*(text or b"").lower().split(), END]


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all ``texts`` (``text``), words in UTF-8."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"]
            )

        for batch in batches:
            for text in batch["text"].to_pylist():
                counts.update(tokens(text))
                if len(counts) > COUNTED_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    rows = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "word binary, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """What tasks know of the corpus: totals, frequent words and classes."""

    n_tokens: int
    n_words: int
    place: dict[bytes, int]  # of each known word in the two arrays
    counts: np.ndarray
    classes: np.ndarray
    endings: dict[bytes, int]
    class_counts: np.ndarray
    class_weights: np.ndarray  # of the words that share the class: their counts plus one each, and one

    def __post_init__(self) -> None:
        """The known words in the order of their classes, and where each class starts there."""
        known = self.classes[:-1]
        self.members = np.argsort(known, kind="stable")
        self.starts = np.searchsorted(known[self.members], np.arange(len(self.class_counts) + 1))
        self.summed = np.append(0.0, np.cumsum(self.counts[self.members] + 1.0))
        self.known_weights = np.diff(self.summed[self.starts])

    def classes_of(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The words' places, -1 for those not known, and their classes."""
        places = np.fromiter(map(self.place.get, words, repeat(-1)), np.int64, len(words))
        classes = self.classes[places]
        rare = np.flatnonzero(places < 0)
        classes[rare] = [self.endings.get(words[i][-2:], OTHER_CLASS) for i in rare.tolist()]
        return places, classes


def vocabulary(counts: DataFrame, known_words: int = KNOWN_WORDS) -> tuple[Vocabulary, DataFrame]:
    """The vocabulary of ``counts`` (word, n), and the counts of the words that it leaves out."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    # Levels of frequency, eight to each power of two, tell which words are the most frequent.
    level = F.floor(F.log2("n") * 8)
    short = F.octet_length("word") <= KNOWN_BYTES
    least, held = None, 0
    for row in sorted(counts.filter(short).groupBy(level.alias("level")).count().collect(), reverse=True):
        held += row["count"]
        if held > known_words:
            break
        least = row["level"]
    # The end is always known: it begins every text, however rare it is in long ones.
    known = F.col("word") == END
    if least is not None:
        known = known | (short & (level >= least))
    table = counts.filter(known).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    words, n = table["word"].to_pylist(), table["n"].to_numpy().astype(np.int64)

    own = [word for word in words[: WORD_CLASSES + 1] if word != END][:WORD_CLASSES]
    shared = counts.filter(~F.col("word").isin([END, *own]))
    ending = F.when(F.octet_length("word") > 2, F.substring("word", -2, 2)).otherwise(F.col("word"))
    sums = shared.groupBy(ending.alias("ending")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()
    sums.sort(key=lambda r: (-r["n"], bytes(r["ending"])))
    first = OTHER_CLASS + 1 + len(own)
    endings = {bytes(r["ending"]): first + i for i, r in enumerate(sums[:ENDING_CLASSES])}
    class_of = {END: END_CLASS} | {word: OTHER_CLASS + 1 + i for i, word in enumerate(own)}

    size = first + len(endings)
    class_counts, weights = np.zeros(size), np.zeros(size)
    for r in sums:
        at = endings.get(bytes(r["ending"]), OTHER_CLASS)
        class_counts[at] += r["n"]
        weights[at] += r["n"] + r["words"]
    weights[[OTHER_CLASS, *endings.values()]] += 1
    for word, count in zip(words[: WORD_CLASSES + 1], n.tolist()):
        if word in class_of:
            class_counts[class_of[word]] = count
    if END in words:
        class_counts[END_CLASS] = n[words.index(END)]
    classes = np.array([class_of.get(word) or endings.get(word[-2:], OTHER_CLASS) if word != END else END_CLASS for word in words] + [0], np.int64)
    found = Vocabulary(total[0], total[1], {w: i for i, w in enumerate(words)}, n, classes, endings, class_counts, weights)
    return found, counts.filter(~known)


class Network:
    """The log-bilinear model: the parameters of the classes in one vector, and those of the
    known words, a row each, as context (``near``) and as the next word (``own``). The last row
    is that of all other words and stays zero."""

    def __init__(self, n_classes: int, values: np.ndarray, near: np.ndarray | None = None, own: np.ndarray | None = None) -> None:
        self.n, self.values = n_classes, values.astype(np.float32)
        cuts = np.cumsum([n_classes * SIZE, n_classes * SIZE, CONTEXT * SIZE * SIZE])
        context, target, maps, self.bias = np.split(self.values, cuts)
        self.context, self.target = context.reshape(-1, SIZE), target.reshape(-1, SIZE)
        self.maps = maps.reshape(CONTEXT, SIZE, SIZE)
        none = np.zeros((1, SIZE), np.float32)
        self.near, self.own = none if near is None else near, none if own is None else own

    @classmethod
    def new(cls, class_counts: np.ndarray, n_words: int = 0) -> Network:
        """A network that gives each class its share of all tokens, and each word its share of
        the class, whatever the context."""
        n, random = len(class_counts), np.random.default_rng(0)
        vectors = random.normal(0, 0.1, (2, n * SIZE))
        maps = np.tile(np.eye(SIZE).ravel() / CONTEXT, CONTEXT)
        values = np.concatenate([*vectors, maps, np.log((class_counts + 1) / (class_counts.sum() + n))])
        return cls(n, values, *np.zeros((2, n_words + 1, SIZE), np.float32))

    @classmethod
    def joined(cls, n_classes: int, n_words: int, parts: np.ndarray) -> Network:
        """The network whose parameters are ``parts``, in rows as :func:`_parts` lists them."""
        values, near, own = np.split(parts, [len(parts) - 2 * (n_words + 1), len(parts) - n_words - 1])
        n_values = n_classes * (2 * SIZE + 1) + CONTEXT * SIZE * SIZE
        return cls(n_classes, values.ravel()[:n_values], near, own)

    def vectors(self, classes: np.ndarray, places: np.ndarray | None = None) -> np.ndarray:
        """What tokens contribute as context: the vectors of their classes plus their own."""
        found = self.context[classes]
        return found if places is None else found + self.near[places]

    def predicted(self, held: np.ndarray) -> np.ndarray:
        """The vectors predicted after each ``CONTEXT`` consecutive ones of the runs ``held``
        (run, token, value), one run after the other."""
        runs, length, _ = held.shape
        n = length - CONTEXT + 1
        flat, found = held.reshape(-1, SIZE), np.zeros((runs, n, SIZE), np.float32)
        for i, m in enumerate(self.maps):
            first = CONTEXT - 1 - i
            found += (flat @ m).reshape(held.shape)[:, first : first + n]
        return found.reshape(-1, SIZE)

    def log_probabilities(self, before: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Natural logarithms of the normalised probabilities of ``classes``, each after the
        ``CONTEXT`` classes of its row in ``before``."""
        return self.class_logs(self.predicted(self.vectors(before)), classes)

    def class_logs(self, predicted: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """The same after contexts from which the vectors ``predicted`` follow."""
        found = np.empty(len(classes), np.float64)
        weights = np.ascontiguousarray(self.target.T)
        for at in range(0, len(classes), SCORED):
            own = slice(at, at + SCORED)
            scores = predicted[own] @ weights
            scores += self.bias
            if scores.max() > 50:
                scores -= scores.max(axis=1, keepdims=True)
            true = scores[np.arange(len(scores)), classes[own]]
            found[own] = true - np.log(np.exp(scores, out=scores).sum(axis=1))
        return found

    def share_logs(self, predicted: np.ndarray, places: np.ndarray, classes: np.ndarray, vocab: Vocabulary) -> np.ndarray:
        """Natural logarithms of the words' shares of their classes, without the factor of the
        word's count plus one."""
        found = np.zeros(len(classes), np.float64)
        order = np.argsort(classes, kind="stable")
        ends = np.searchsorted(classes[order], np.arange(self.n + 1))
        lengths = np.sqrt((predicted * predicted).sum(axis=1))
        scores = np.empty(SCORED * SCORED_WORDS, np.float32)
        for c in np.flatnonzero((np.diff(ends) > 0) & (vocab.class_weights > 0)).tolist():
            members = vocab.members[vocab.starts[c] : vocab.starts[c + 1]]
            vectors, weights = np.ascontiguousarray(self.own[members].T), (vocab.counts[members] + 1).astype(np.float32)
            rest, longest = vocab.class_weights[c] - vocab.known_weights[c], np.sqrt((vectors * vectors).sum(axis=0).max(initial=0))
            for first in range(ends[c], ends[c + 1], SCORED):
                own = order[first : min(first + SCORED, ends[c + 1])]
                # No product exceeds that of the lengths.
                over = max(0.0, float(lengths[own].max() * longest) - 50)
                total = np.full(len(own), rest * np.exp(-over))
                for at in range(0, len(members), SCORED_WORDS):
                    part = vectors[:, at : at + SCORED_WORDS]
                    held = scores[: len(own) * part.shape[1]].reshape(len(own), -1)
                    np.matmul(predicted[own], part, out=held)
                    if over:
                        held -= over
                    total += np.exp(held, out=held) @ weights[at : at + SCORED_WORDS]
                found[own] = -over - np.log(total)
        shared = vocab.class_weights[classes] > 0
        return found + np.where(shared, (predicted * self.own[places]).sum(axis=1), -np.log(np.append(vocab.counts, 0)[places] + 1.0))


def _summed(rows: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """The sums of the ``rows`` that have each number below ``n`` in ``at``."""
    cells = (at[:, None] * SIZE + np.arange(SIZE)).ravel()
    return np.bincount(cells, rows.ravel(), n * SIZE).reshape(n, SIZE)


class Rows:
    """Word vectors in training: AdaGrad with one rate for each row, and how often it was used."""

    def __init__(self, values: np.ndarray) -> None:
        self.values, self.squares, self.uses = values, np.ones(len(values), np.float32), np.zeros(len(values), np.int64)

    def add(self, places: np.ndarray, steps: np.ndarray) -> None:
        """Follow the ``steps``, summed for each of the ``places``; -1 stands for no word."""
        order = np.argsort(places, kind="stable")
        order = order[np.searchsorted(places[order], 0) :]
        if len(order):
            places = places[order]
            first = np.flatnonzero(np.diff(places, prepend=-1))
            found, uses = places[first], np.diff(first, append=len(places))
            summed = np.add.reduceat(steps[order], first, axis=0)
            self.squares[found] += (summed * summed).mean(axis=1)
            self.values[found] += WORD_RATE * summed / np.sqrt(self.squares[found])[:, None]
            self.uses[found] += uses


class Trainer:
    """Fits a network by noise-contrastive estimation with AdaGrad."""

    def __init__(self, network: Network, vocab: Vocabulary, seed: int) -> None:
        self.net, self.vocab, self.random = network, vocab, np.random.default_rng(seed)
        self.near, self.own = Rows(network.near), Rows(network.own)
        class_counts = vocab.class_counts
        self.noise = (class_counts + 1) / (class_counts.sum() + len(class_counts))
        self.log_noise = np.log(NOISE * self.noise).astype(np.float32)
        self.cumulative = np.cumsum(self.noise)
        self.squares = np.full(len(network.values), 1e-6)

    def learn(self, classes: np.ndarray, places: np.ndarray, true: np.ndarray) -> None:
        """One step over runs of tokens, a row each with the ``CONTEXT`` tokens before it; ``true``
        tells which of a run's own tokens are to be predicted."""
        net, n = self.net, self.net.n
        held = net.vectors(classes, places)
        predicted = net.predicted(held[:, :-1])[true.ravel()]
        own = classes[:, CONTEXT:][true]
        of_class, target, bias = self.class_step(predicted, own)
        slope = np.zeros((*true.shape, SIZE), np.float32)
        slope[true] = of_class + self.word_step(predicted, places[:, CONTEXT:][true], own)

        back, maps, flat = np.zeros_like(held), np.empty(net.maps.shape), slope.reshape(-1, SIZE)
        for i, m in enumerate(net.maps):
            first = CONTEXT - 1 - i
            back[:, first : first + RUN] += (flat @ m.T).reshape(slope.shape)
            maps[i] = held[:, first : first + RUN].reshape(-1, SIZE).T @ flat
        back = back.reshape(-1, SIZE)
        self.near.add(places.ravel(), back)
        context = _summed(back, classes.ravel(), n)
        step = np.concatenate([context.ravel(), target.ravel(), maps.ravel(), bias]) / len(own)
        self.squares += step * step
        net.values += (RATE * step / np.sqrt(self.squares)).astype(np.float32)

    def class_step(self, predicted: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tell the true ``classes`` from ``NOISE`` others drawn for all of them: the slopes of the
        predicted vectors, the class vectors and their biases."""
        net, n = self.net, self.net.n
        drawn = np.minimum(np.searchsorted(self.cumulative, self.random.random(NOISE)), n - 1)
        true, false = net.target[classes], net.target[drawn]
        true_score = (predicted * true).sum(axis=1) + net.bias[classes] - self.log_noise[classes]
        false_score = predicted @ false.T + net.bias[drawn] - self.log_noise[drawn]
        up, down = 1 / (1 + np.exp(true_score)), -1 / (1 + np.exp(-false_score))
        target = _summed(up[:, None] * predicted, classes, n) + _summed(down.T @ predicted, drawn, n)
        bias = np.bincount(classes, up, n) + np.bincount(drawn, down.sum(axis=0), n)
        return up[:, None] * true + down @ false, target, bias

    def word_step(self, predicted: np.ndarray, places: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Tell the true words from others drawn from the same class by their counts; returns the
        slopes of the predicted vectors."""
        vocab, own, slopes = self.vocab, self.net.own, np.zeros_like(predicted)
        at = np.flatnonzero(vocab.class_weights[classes] > 0)
        if not len(at):
            return slopes
        at = at[np.argsort(classes[at], kind="stable")]
        predicted, places, classes = predicted[at], places[at], classes[at]
        slot = (np.arange(len(at)) - np.searchsorted(classes, classes)) % BLOCK
        block = np.cumsum(slot == 0) - 1
        kinds = classes[slot == 0][:, None]
        # Empty slots hold zeros, which add nothing to any step.
        held = np.zeros((len(kinds), BLOCK, SIZE), np.float32)
        held[block, slot] = predicted
        points = self.random.random((len(kinds), BLOCK_NOISE)) * vocab.class_weights[kinds]
        found = np.searchsorted(vocab.summed, vocab.summed[vocab.starts[kinds]] + points, "right") - 1
        drawn = np.where(points < vocab.known_weights[kinds], np.append(vocab.members, -1)[np.minimum(found, len(vocab.members))], -1)
        true, false = own[places], own[drawn]
        down = -1 / (1 + BLOCK_NOISE * np.exp(-(false @ held.transpose(0, 2, 1))))
        up = 1 / (1 + np.exp((predicted * true).sum(axis=1)) / BLOCK_NOISE)
        slopes[at] = up[:, None] * true + (down.transpose(0, 2, 1) @ false)[block, slot]
        self.own.add(np.append(places, drawn), np.concatenate([up[:, None] * predicted, (down @ held).reshape(-1, SIZE)]))
        return slopes

    def learn_texts(self, texts: list[bytes | None]) -> int:
        """Steps over all tokens of the texts, runs in random order; returns their number."""
        words, _, sizes = _flat(texts)
        places, classes = self.vocab.classes_of(words)
        classes, places, at = _streams(classes, places, sizes, self.vocab.place.get(END, -1))
        true = np.zeros(len(classes), bool)
        true[at] = True
        starts = self.random.permutation(np.arange(CONTEXT, len(classes), RUN))
        for first in range(0, len(starts), BATCH // RUN):
            held = starts[first : first + BATCH // RUN, None] + np.arange(-CONTEXT, RUN)
            self.learn(classes[held], places[held], true[held[:, CONTEXT:]])
        return len(words)


def _streams(classes: np.ndarray, places: np.ndarray, sizes: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens' classes and places with ``CONTEXT`` ends before each text, and more behind the
    last to fill its run; and where the tokens stand there."""
    at = np.arange(len(classes)) + CONTEXT * np.repeat(np.arange(1, len(sizes) + 1), sizes)
    length = len(classes) + CONTEXT * len(sizes)
    length += (CONTEXT - length) % RUN
    kinds, near = np.full(length, END_CLASS), np.full(length, end)
    kinds[at], near[at] = classes, places
    return kinds, near, at


def _groups(texts: list[bytes | None]) -> Iterator[list[bytes | None]]:
    """The texts in order, about ``HELD_BYTES`` of them at a time."""
    first = held = 0
    for i, text in enumerate(texts):
        held += len(text or b"")
        if held >= HELD_BYTES:
            yield texts[first : i + 1]
            first, held = i + 1, 0
    if first < len(texts):
        yield texts[first:]


def _flat(texts: Iterable[bytes | None]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """All tokens of the texts, the position of each text's first, and its number of tokens."""
    words = [tokens(text) for text in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    return [word for own in words for word in own], np.cumsum(sizes) - sizes, sizes


def _rows(values: np.ndarray) -> np.ndarray:
    """The values in rows of ``SIZE``, the last filled up with zeros."""
    return np.append(values, np.zeros(-len(values) % SIZE, values.dtype)).reshape(-1, SIZE)


def _parts(values: np.ndarray, near: np.ndarray, own: np.ndarray) -> np.ndarray:
    """All parameters of a network in rows of ``SIZE``."""
    return np.concatenate([_rows(values), near, own])


def fit(texts: DataFrame, vocab: Vocabulary) -> Network:
    """A network trained on all ``texts`` (``text``)."""
    context = texts.sparkSession.sparkContext
    shared = context.broadcast(vocab)
    network = Network.new(vocab.class_counts, len(vocab.counts))
    # One copy for each core learns more and sends fewer vectors than one for each part.
    copies = max(context.defaultParallelism, texts.rdd.getNumPartitions() // PARTS)
    texts = texts.select(F.col("text").cast("binary").alias("text")).coalesce(copies)
    for number in range(PASSES):
        # Word vectors start as zeros, which need not be sent.
        start = context.broadcast((network.values, network.near, network.own) if number else (network.values,))

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vocab = shared.value
            values, *vectors = start.value
            begun = _parts(values, *(vectors or np.zeros((2, len(vocab.counts) + 1, SIZE), np.float32)))
            own = Trainer(Network.joined(len(vocab.class_counts), len(vocab.counts), begun.copy()), vocab, number)
            learned = sum(own.learn_texts(texts) for batch in batches for texts in _groups(batch["text"].to_pylist()))
            if learned:
                steps = _parts(own.net.values, own.net.near, own.net.own) - begun
                uses = np.concatenate([np.full(len(_rows(own.net.values)), learned), own.near.uses, own.own.uses]).astype(np.float32)
                for at in range(0, len(uses), SENT):
                    n = uses[at : at + SENT]
                    if n.any():
                        # A step needs less precision than the value it leads to.
                        sent = [[at], [n.tobytes()], [steps[at : at + SENT].astype(np.float16).tobytes()]]
                        yield pa.RecordBatch.from_arrays([pa.array(sent[0]), *(pa.array(part, pa.binary()) for part in sent[1:])], ["first", "n", "steps"])

        def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, list[np.ndarray]] = {}
            for batch in batches:
                for first, n, steps in zip(*(column.to_pylist() for column in batch.columns)):
                    n = np.frombuffer(n, np.float32).astype(np.float64)
                    steps = np.frombuffer(steps, np.float16).reshape(-1, SIZE) * n[:, None]
                    known = sums.setdefault(first, [np.zeros(len(n)), np.zeros(steps.shape)])
                    known[0] += n
                    known[1] += steps
            for first, (n, steps) in sums.items():
                mean = (steps / np.maximum(n, 1)[:, None]).astype(np.float32)
                yield pa.RecordBatch.from_arrays([pa.array([first]), pa.array([mean.tobytes()], pa.binary())], ["first", "steps"])

        fitted = texts.mapInArrow(train, "first long, n binary, steps binary")
        # A task holds the sums of its own parts of the network, however many copies there are.
        means = fitted.repartition("first").mapInArrow(average, "first long, steps binary").toArrow()
        parts = _parts(network.values, network.near, network.own)
        for first, steps in zip(means["first"].to_pylist(), means["steps"].to_pylist()):
            parts[first : first + SENT] += np.frombuffer(steps, np.float32).reshape(-1, SIZE)
        network = Network.joined(network.n, len(vocab.counts), parts)
        start.unpersist()
    shared.unpersist()
    return network


def score(docs: DataFrame, vocab: Vocabulary, rare: DataFrame, network: Network) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) of every document."""
    context = docs.sparkSession.sparkContext
    shared, values = context.broadcast(vocab), context.broadcast((network.values, network.near, network.own))
    kind = "struct<n_tokens:long,n_known:long,logs:double,score:double,rare:array<binary>>"

    @F.arrow_udf(kind)
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab, net = shared.value, Network(len(shared.value.class_counts), *values.value)
        shares = np.log10(np.append(vocab.counts, 0) + 1.0)
        end = vocab.place.get(END, -1)
        for batch in batches:
            found = []
            for texts in _groups(batch.to_pylist()):
                words, first, sizes = _flat(texts)
                places, classes = vocab.classes_of(words)
                logs = np.where(places < 0, 0, shares[places])
                kinds, near, at = _streams(classes, places, sizes, end)
                predicted = net.predicted(net.vectors(kinds, near)[None, :-1])[at - CONTEXT]
                found_logs = net.class_logs(predicted, classes) + net.share_logs(predicted, places, classes, vocab)
                scores = found_logs / np.log(10) + logs
                unknown = np.flatnonzero(places < 0)
                n_unknown = np.diff(np.searchsorted(unknown, np.append(first, len(words))))
                rare = pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(n_unknown)), pa.int32()), pa.array([words[i] for i in unknown.tolist()], pa.binary())
                )
                sums = [np.add.reduceat(values, first) for values in (logs, scores)]
                columns = [pa.array(sizes), pa.array(sizes - n_unknown), *map(pa.array, sums), rare]
                found.append(pa.StructArray.from_arrays(columns, ["n_tokens", "n_known", "logs", "score", "rare"]))
            yield pa.concat_arrays(found)

    scored = store(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), read(F.col("text").cast("binary")).alias("found")))
    uses = scored.select("row", F.explode("found.rare").alias("word")).groupBy("row", "word").agg(F.count(F.lit(1)).alias("uses"))
    more = uses.join(rare, "word").groupBy("row").agg(
        F.sum("uses").alias("known"), F.sum(F.col("uses") * F.log10(F.col("n") + 1)).alias("more")
    )
    logs, known = F.coalesce("more", F.lit(0.0)), F.coalesce("known", F.lit(0))
    unit = float(np.log10(vocab.n_tokens + vocab.n_words + 1))
    return scored.join(more, "row", "left").select(
        "doc_id",
        "found.n_tokens",
        (F.col("found.n_known") + known).alias("n_known"),
        (F.col("found.logs") + logs - F.col("found.n_tokens") * unit).alias("base_score"),
        (F.col("found.score") + logs).alias("score"),
    )


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log10 probabilities of all documents under the network and under add-one word counts,
    both learned from the documents outside the held-out seventh."""
    docs = documents(spark, source_dir)
    held_out = in_fold(F.col("doc_id"), 7, 2)
    training = docs.filter(~held_out)
    counts = store(word_counts(training))
    vocab, rare = vocabulary(counts)
    scored = score(docs, vocab, rare, fit(training, vocab))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(vocab.n_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
