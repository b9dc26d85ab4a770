"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its evidence is the make-up of its characters and
that of the lines before and after it; the chain makes neighbouring lines agree
as far as the training texts do. Forward-backward gives each line's probability
of being good, and a document's score is their mean, weighted by line length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.frames import labelled_sample, read
from lendlake.llm.wordhash import SPACED, byte_class, word_slices

#: Training uses at most this many labelled texts of each class, none longer than SAMPLE_BYTES.
SAMPLE_DOCUMENTS, SAMPLE_BYTES = 2000, 65_536
_LINES = byte_class(b"\n")
#: Kinds of characters whose shares describe a line.
_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t\r", b".,;:?'\"-()", b"!", b"|/\\_=<>[]{}~^`",
          b"#$%&*+@", bytes(range(0x80, 0x100))]
_COUNTED = np.array([~byte_class(kind) for kind in _KINDS])


class Lines(NamedTuple):
    """Lines of consecutive documents: document d owns rows first[d] to first[d + 1] of `features`."""

    features: np.ndarray
    lengths: np.ndarray
    first: np.ndarray


def line_features(texts: pa.Array) -> Lines:
    """Shares of each kind of character and of doubled words, mean word length and length of every non-empty line.

    The features of the lines before and after follow a line's own. A text without lines counts as one empty line.
    """
    shares, lengths, counts = [], [], []
    for lines, spaced in zip(word_slices(texts, _LINES), word_slices(texts, SPACED)):
        length = lines.ends - lines.starts
        totals = np.zeros((len(_KINDS), len(lines.data) + 1), np.int32)
        np.cumsum(_COUNTED[:, lines.data], axis=1, out=totals[:, 1:])
        kinds = (totals[:, lines.ends] - totals[:, lines.starts]).T
        words = kinds[:, 3] + 1
        line = np.searchsorted(lines.starts, spaced.starts, "right") - 1
        doubled = np.flatnonzero((spaced.hashes[1:] == spaced.hashes[:-1]) & (line[1:] == line[:-1])) + 1
        doubled = np.bincount(line[doubled], minlength=len(length)) / words
        own = np.column_stack([kinds / length[:, None], doubled, np.log1p(length), np.log(length / words), np.ones(len(length))])
        n = np.diff(lines.first)
        # texts without lines get one of their own
        at = np.repeat(lines.first[:-1][n == 0], 1)
        shares.append(np.insert(own, at, 0, axis=0))
        lengths.append(np.insert(length, at, 1))
        counts.append(np.maximum(n, 1))
    if not counts:
        return Lines(np.zeros((0, 3 * (len(_KINDS) + 4))), np.zeros(0), np.zeros(1, np.int64))
    own, first = np.concatenate(shares), np.concatenate([[0], np.cumsum(np.concatenate(counts))])
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1]], after[first[1:] - 1] = 0, 0
    return Lines(np.hstack([own, before, after]), np.concatenate(lengths), first)


class ChainField:
    """A two-state chain: state 1 of a line weighs exp(features @ weights), each pair of neighbours exp(links)."""

    def __init__(self, weights: np.ndarray, links: np.ndarray, bias: float = 0.0):
        self.weights, self.links, self.bias = weights, links, bias

    def marginals(self, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
        """Probability of state 1 for every line, and of each pair of states for every line and the one before it."""
        sizes = np.diff(lines.first)
        order = np.argsort(-sizes, kind="stable")
        first, active = lines.first[:-1][order], np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")
        state = np.ones((len(lines.features), 2))
        state[:, 1] = np.exp(np.clip(lines.features @ self.weights + self.bias, -30, 30))
        link = np.exp(self.links)
        forward, backward = state / state.sum(1, keepdims=True), np.full_like(state, 0.5)
        pairs = np.zeros((len(state), 2, 2))
        for t in range(1, len(active)):
            at = first[:active[t]] + t
            value = forward[at - 1] @ link * state[at]
            forward[at] = value / value.sum(1, keepdims=True)
        for t in range(len(active) - 1, 0, -1):
            at = first[:active[t]] + t
            ahead = state[at] * backward[at]
            value = ahead @ link.T
            backward[at - 1] = value / value.sum(1, keepdims=True)
            both = forward[at - 1][:, :, None] * link * ahead[:, None, :]
            pairs[at] = both / both.sum((1, 2), keepdims=True)
        good = forward * backward
        return good[:, 1] / good.sum(1), pairs

    def scores(self, lines: Lines) -> np.ndarray:
        """Length-weighted mean probability of good lines for each document."""
        if not len(lines.lengths):
            return np.zeros(0)
        good, _ = self.marginals(lines)
        return np.add.reduceat(good * lines.lengths, lines.first[:-1]) / np.add.reduceat(lines.lengths, lines.first[:-1])


def fit(texts: pa.Array, labels: np.ndarray, share_good: float, steps: int = 300, ridge: float = 1e-3) -> ChainField:
    """Maximum-likelihood field in which every line of a text carries the text's label.

    Classes are weighted so that good texts count for `share_good` of all.
    """
    lines = line_features(texts)
    if len(set(labels.tolist())) < 2:
        share = min(max(share_good, 1e-6), 1 - 1e-6)
        return ChainField(np.zeros(lines.features.shape[1]), np.zeros((2, 2)), float(np.log(share / (1 - share))))
    mean, spread = lines.features.mean(0), lines.features.std(0) + 1e-6
    scaled = lines._replace(features=(lines.features - mean) / spread)
    weight = np.where(labels == 1, share_good / labels.mean(), (1 - share_good) / (1 - labels.mean()))
    sizes = np.diff(lines.first)
    label, weight = np.repeat(labels, sizes), np.repeat(weight / sizes, sizes) / len(labels)
    inner = np.ones(len(label), bool)
    inner[lines.first[:-1]] = False
    seen = np.array([[weight[inner & (label == 0)].sum(), 0], [0, weight[inner & (label == 1)].sum()]])
    params = np.zeros(scaled.features.shape[1] + 5)
    speed, scale = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        good, pairs = ChainField(params[:-5], params[-5:-1].reshape(2, 2), params[-1]).marginals(scaled)
        error = weight * (good - label)
        slope = np.concatenate([error @ scaled.features, (np.tensordot(weight, pairs, 1) - seen).ravel(), [error.sum()]]) + ridge * params
        speed, scale = 0.9 * speed + 0.1 * slope, 0.99 * scale + 0.01 * slope**2
        params -= 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    weights = params[:-5] / spread
    return ChainField(weights, params[-5:-1].reshape(2, 2), float(params[-1] - mean @ weights))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", learn_from: Column | None = None) -> ChainField:
    """Fit the field on a bounded sample of labelled texts; `learn_from` restricts the labels used."""
    sample = labelled_sample(docs, labels, label, learn_from, SAMPLE_DOCUMENTS, SAMPLE_BYTES)
    return fit(sample.texts, sample.labels, sample.share)


def score_documents(docs: DataFrame, field: ChainField, carry: Sequence[str] = (), text: str = "text") -> DataFrame:
    """`carried` (a struct of the columns named in `carry`) and score (0 to 1, higher is better) for each row.

    Null and empty texts are scored as one empty line.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    carried = F.struct(*[F.col(c) for c in carry]) if carry else F.struct(F.lit(None).cast("int").alias("none"))
    given = docs.select(carried.alias("carried"), F.col(text).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                yield pa.RecordBatch.from_arrays([part["carried"], pa.array(shared.value.scores(line_features(part["text"])))],
                                                 names=["carried", "score"])

    return given.mapInArrow(score, f"carried {given.schema['carried'].dataType.simpleString()}, score double")


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """The quality score of every document, learned from two thirds of the labels; the rest is marked as held out."""
    docs, third = read(spark, location, "documents"), F.crc32(F.col("doc_id").cast("string")) % 3
    field = train(docs, read(spark, location, "labels"), learn_from=third != 1)
    scored = score_documents(docs, field, carry=["doc_id"]).select("carried.doc_id", "score")
    return scored.select("doc_id", (third == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
