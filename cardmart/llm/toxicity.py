"""A convolutional text classifier for toxic documents, trained in numpy.

A word is embedded as the mean of learned vectors for hashes of the whole word and of its first
few bytes, so that word forms never met share what their stems have taught. Filters of several
widths slide over the words, each keeps its strongest response anywhere in the text, and a
logistic layer turns those into a score. A long text is read whole.

Training takes a bounded, hashed sample of labelled rows; thresholds for acting on a score are set
by language on all labelled rows that training left out, at the share of toxic ones among all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.llm.textbytes import Words, column_bytes, slices

STEMS = (3, 4, 5, 6, 7)
BUCKET_BITS = 16
WIDTHS = (1, 2, 3)
FILTERS = 8
SIZE = 12
PASSES = 14
BATCH = 64
STEPS = 20
LEAST_HELD = 20


def word_features(words: Words) -> np.ndarray:
    """Embedding rows of each word: of the whole word and of its beginnings."""
    start, length = words.start, words.end - words.start
    shift = np.uint64(64 - BUCKET_BITS)
    whole = words.hashes() >> shift
    stems = [words.sums.of(start, start + np.minimum(length, k)) >> shift for k in STEMS]
    return np.stack([whole, *stems], axis=1).astype(np.int32)


@dataclass
class Network:
    """Embeddings, per width the filters (width, SIZE, FILTERS) and their offsets, and the last layer."""

    embedding: np.ndarray
    filters: list[np.ndarray]
    offsets: list[np.ndarray]
    weights: np.ndarray
    bias: float

    @classmethod
    def new(cls, seed: int = 3) -> Network:
        draw = np.random.default_rng(seed)
        normal = lambda *shape, scale: (draw.standard_normal(shape) * scale).astype(np.float32)
        return cls(normal(1 << BUCKET_BITS, SIZE, scale=0.1), [normal(w, SIZE, FILTERS, scale=0.3) for w in WIDTHS],
                   [np.zeros(FILTERS, np.float32) for _ in WIDTHS], normal(FILTERS * len(WIDTHS), scale=0.3), 0.0)

    def embed(self, features: np.ndarray) -> np.ndarray:
        total = self.embedding[features[:, 0]]
        for k in range(1, features.shape[1]):
            total += self.embedding[features[:, k]]
        return total / np.float32(features.shape[1])

    def pooled(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The strongest response, at least 0, of each filter in each text."""
        n, out = len(first) - 1, []
        filled = np.flatnonzero(np.diff(first))
        for width, filters, offset in zip(WIDTHS, self.filters, self.offsets):
            best = np.zeros((n, FILTERS), np.float32)
            if len(filled):
                response = words @ filters[0]
                for k in range(1, width):
                    later = words[k:] @ filters[k]
                    inside = np.ones(len(later), bool)
                    for j in range(k):  # a window ends with its text: what lies beyond counts as 0
                        cut = first[1:-1] - 1 - j
                        inside[cut[(cut >= 0) & (cut < len(later))]] = False
                    response[: len(later)] += later * inside[:, None]
                best[filled] = np.maximum(np.maximum.reduceat(response, first[filled], axis=0) + offset, 0)
            out.append(best)
        return np.concatenate(out, axis=1)

    def scores(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        total = self.pooled(self.embed(features), first) @ self.weights + self.bias
        return 1 / (1 + np.exp(-total.astype(np.float64)))


class _Adam:
    """Step sizes from running means of the gradient and of its square."""

    def __init__(self, value: np.ndarray, rate: float) -> None:
        self.value, self.rate, self.mean, self.square, self.steps = value, rate, np.zeros_like(value), np.zeros_like(value), 0

    def step(self, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)) -> None:
        self.steps += 1
        self.mean[rows] = 0.9 * self.mean[rows] + 0.1 * gradient
        self.square[rows] = 0.99 * self.square[rows] + 0.01 * gradient * gradient
        size = self.rate / (1 - 0.9 ** min(self.steps, 200))
        self.value[rows] -= size * self.mean[rows] / (np.sqrt(self.square[rows]) + 1e-6)


def train(texts: list[np.ndarray], labels: np.ndarray, seed: int = 3) -> Network:
    """Fit a network to texts given as arrays of word features. Only each filter's strongest place in a text learns."""
    net = Network.new(seed)
    rate = 0.01
    embedding, weights = _Adam(net.embedding, rate), _Adam(net.weights, rate)
    filters, offsets = [_Adam(f, rate) for f in net.filters], [_Adam(o, rate) for o in net.offsets]
    labels = labels.astype(np.float32)
    share = min(max(float(labels.mean()), 0.02), 0.98) if len(labels) else 0.5
    importance = np.where(labels > 0, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
    draw = np.random.default_rng(seed)
    for _ in range(PASSES):
        order = draw.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            some = [i for i in order[at : at + BATCH] if len(texts[i])]
            if not some:
                continue
            counts = np.array([len(texts[i]) for i in some])
            features, first = np.concatenate([texts[i] for i in some]), np.append(0, np.cumsum(counts))
            words = net.embed(features)
            pooled, places = [], []
            for width, kernel, offset in zip(WIDTHS, net.filters, net.offsets):
                padded = np.concatenate([words, np.zeros((width, SIZE), np.float32)])
                ends = np.repeat(first[1:], counts)
                response = words @ kernel[0]
                for k in range(1, width):
                    inside = (np.arange(len(words)) + k < ends)[:, None]
                    response += (padded[k : k + len(words)] @ kernel[k]) * inside
                place = np.stack([first[i] + response[first[i] : first[i + 1]].argmax(axis=0) for i in range(len(some))])
                places.append(place)
                pooled.append(np.take_along_axis(response, place, axis=0) + offset)
            raw = np.concatenate(pooled, axis=1)
            active = np.maximum(raw, 0)
            chance = 1 / (1 + np.exp(-(active @ net.weights + net.bias)))
            error = ((chance - labels[some]) * importance[some] / len(some)).astype(np.float32)
            back = error[:, None] * net.weights * (raw > 0)
            weights.step(active.T @ error + 1e-4 * net.weights)
            net.bias -= rate * 5 * float(error.sum())
            moved_rows, moved = [], []
            for k, (width, place) in enumerate(zip(WIDTHS, places)):
                part = back[:, k * FILTERS : (k + 1) * FILTERS]
                gradient = np.zeros_like(net.filters[k])
                for j in range(width):
                    inside = place + j < first[1:, None]
                    row = np.minimum(place + j, len(words) - 1)
                    felt = part * inside
                    gradient[j] = np.einsum("tfs,tf->sf", words[row], felt)
                    moved_rows.append(row.ravel())
                    moved.append((felt[:, :, None] * net.filters[k][j].T[None]).reshape(-1, SIZE))
                filters[k].step(gradient)
                offsets[k].step(part.sum(axis=0))
            rows, changes = np.concatenate(moved_rows), np.concatenate(moved)
            live = np.abs(changes).sum(axis=1) > 0
            if live.any():
                wide = features[rows[live]]
                touched, member = np.unique(wide.ravel(), return_inverse=True)
                gradient = np.zeros((len(touched), SIZE), np.float32)
                np.add.at(gradient, member.ravel(), np.repeat(changes[live], wide.shape[1], axis=0) / wide.shape[1])
                embedding.step(gradient, touched)
    return net


def column_features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For runs [first, last) of texts: the features of their words, and each text's first word."""
    data, offsets = column_bytes(column)
    for first, last in slices(offsets, 1 << 18):
        words = Words(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        yield first, last, word_features(words), words.first


@dataclass(frozen=True)
class Classifier:
    """A trained network, the score from which each language counts as toxic, and that for all others."""

    network: Network
    thresholds: dict[str, float]
    threshold: float = 0.5


def best_threshold(scores: np.ndarray, labels: np.ndarray, counts: np.ndarray | None = None) -> float:
    """The cut with the best F1 on these rows, halfway to the next lower score; 0.5 without both labels.

    ``counts`` says how many rows each entry stands for, one if not given.
    """
    if labels.sum() == 0 or labels.sum() == len(labels):
        return 0.5
    order = np.argsort(-scores, kind="stable")
    counts = np.ones(len(scores)) if counts is None else counts[order]
    hits = np.cumsum(counts * labels[order])
    value = 2 * hits / (np.cumsum(counts) + hits[-1])
    value[:-1][scores[order][1:] == scores[order][:-1]] = -1
    best = int(np.argmax(value))
    return float((scores[order][best] + (scores[order][best + 1] if best + 1 < len(order) else 0.0)) / 2)


def _thresholds(network: Network, documents: DataFrame, labels: DataFrame) -> Classifier:
    """Thresholds from documents with labels (doc_id, label, learned), where the network hasn't learned from them.

    Rows are counted in Spark by language, label and step of score. Training takes more of one label than of
    the other, so the rest is weighted to the share that each label has among all rows of the language. Scores are joined
    with labels, not texts, so that no text is shuffled.
    """
    scored = score_documents(documents, Classifier(network, {}), "doc_id", F.coalesce("lang", F.lit("")).alias("language")).join(labels, "doc_id")
    inner = F.least(F.greatest("score", F.lit(1e-9)), F.lit(1 - 1e-9))
    step = F.floor(F.log(inner / (1 - inner)) * STEPS).alias("step")
    counts = scored.groupBy("language", "label", "learned", step).agg(F.count(F.lit(1)).alias("n")).toPandas()
    held = counts[~counts["learned"].astype(bool)]

    def threshold(counts: pd.DataFrame, held: pd.DataFrame) -> float:
        weight = held["label"].map(counts.groupby("label")["n"].sum() / held.groupby("label")["n"].sum())
        score = 1 / (1 + np.exp(-(held["step"].to_numpy(float) + 0.5) / STEPS))
        return best_threshold(score, held["label"].to_numpy(), (held["n"] * weight).to_numpy(float))

    rows = held.groupby(["language", "label"])["n"].sum()
    enough = [x for x in held["language"].unique() if min(rows.get((x, 0), 0), rows.get((x, 1), 0)) >= LEAST_HELD]
    by_language = {x: threshold(counts[counts["language"] == x], held[held["language"] == x]) for x in enough}
    return Classifier(network, by_language, threshold(counts, held))


def fit(documents: DataFrame, labels: DataFrame, per_label: int = 1500) -> Classifier:
    """Fit on documents (doc_id, text, lang) by labels (doc_id, toxic): at most ``per_label`` rows of each
    label, drawn by a hash of the id, so that the sample's size never grows with the tables. A fifth of
    them is held back; it and all labelled rows that weren't drawn set the thresholds.

    A language with fewer than LEAST_HELD such rows of a label takes the threshold of all languages. Rows
    without a label or text teach nothing. Without any rows every score is that of an untrained network,
    near 0.5.
    """
    known = labels.where("toxic is not null").select("doc_id", "toxic", F.xxhash64("doc_id").alias("draw"))
    picked = [known.where(F.col("toxic") == label).orderBy("draw", "doc_id").limit(per_label) for label in (0, 1)]
    filled = documents.where("text is not null").select("doc_id", "text", "lang")
    # the picked ids are at most twice per_label
    sample = filled.join(F.broadcast(picked[0].union(picked[1])), "doc_id")
    rows = sample.select("doc_id", "text", "toxic", "draw").toArrow().sort_by([("draw", "ascending"), ("toxic", "ascending")])
    rows = rows.filter(pa.array(np.arange(len(rows)) % 5 != 4))
    texts = [features[a:b] for _, _, features, first in column_features(rows["text"]) for a, b in zip(first, first[1:])]
    network = train(texts, np.array(rows["toxic"].to_pylist(), np.int64))
    learned = documents.sparkSession.createDataFrame(rows.select(["doc_id"])).distinct().withColumn("learned", F.lit(True))
    marked = known.select("doc_id", F.col("toxic").alias("label")).join(F.broadcast(learned), "doc_id", "left")
    return _thresholds(network, filled, marked.withColumn("learned", F.coalesce("learned", F.lit(False))))


def score_documents(documents: DataFrame, classifier: Classifier, *keep: str | Column) -> DataFrame:
    """The columns ``keep`` of every document, its ``score`` (0 to 1, of the text alone) and ``toxic``,
    whether the score reaches the threshold of its ``lang``. A null text reads as empty."""
    sent = documents.sparkSession.sparkContext.broadcast(classifier)
    kept = documents.select(*keep)
    names = [*kept.columns, "score", "toxic"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in batches:
            scores = [known.network.scores(features, first) for _, _, features, first in column_features(batch.column(0))]
            score = np.concatenate([*scores, np.zeros(0)])
            cut = np.array([known.thresholds.get(x or "", known.threshold) for x in batch.column(1).to_pylist()])
            columns = [*batch.columns[2:], pa.array(score), pa.array(score >= cut, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = kept.withColumns({"score": F.lit(0.0), "toxic": F.lit(False)}).schema
    return documents.select(F.col("text"), F.col("lang"), *keep).mapInArrow(work, schema)
