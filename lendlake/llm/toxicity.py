"""Toxicity from the nearest labelled examples, by exact TF-IDF cosine.

Examples are a bounded sample of labelled texts. Their terms are those whose
presence goes with the label; how rare each is comes from all documents. The
examples stand in an inverted index cut into blocks, with the largest weight of
every term in every block. A search visits blocks in the order of the best
score they could hold and stops when none left can reach the result, so it
gives exactly the nearest examples. Their votes, weighted by similarity, make
the score, and the examples themselves are the evidence.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.frames import Sample, labelled_sample, read
from lendlake.llm.wordhash import ALPHANUMERIC, word_slices

#: The index holds at most this many labelled texts of each class, none longer than EXAMPLE_BYTES.
EXAMPLES, EXAMPLE_BYTES = 3000, 65_536
BLOCK, NEIGHBOURS = 64, 15
#: A term counts as related to the label from this chi-squared value and number of texts on.
RELATED, LEAST_TEXTS = 25.0, 3
#: It must also explain this share of the label's variance, which keeps out the rare words of a few copied texts.
EXPLAINED = 0.012
#: Beside whole words, the first bytes of longer words are terms, so that inflected and compound words match.
BEGINNINGS = (4, 5, 6, 7, 8)


def term_counts(texts: pa.Array, vocabulary: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, term and count of every distinct term in every text; with a sorted vocabulary, terms are places in it."""
    docs, terms, counts = [], [], []
    if vocabulary is not None:
        maybe = np.zeros(1 << 16, bool)
        maybe[vocabulary & np.uint64(0xFFFF)] = True
    for words in word_slices(texts, ALPHANUMERIC, lower=True):
        parts = [(words.owners() + words.docs.start, words.hashes)]
        for size in BEGINNINGS:
            longer, term = words.beginnings(size)
            parts.append((parts[0][0][longer], term + np.uint64(size)))
        if vocabulary is not None:
            for i, (owner, term) in enumerate(parts):
                known = np.flatnonzero(maybe[term & np.uint64(0xFFFF)])
                place = np.searchsorted(vocabulary, term[known])
                real = np.append(vocabulary, np.uint64(0))[place] == term[known]
                parts[i] = owner[known[real]], place[real]
        owner, term = (np.concatenate(p) for p in zip(*parts))
        order = np.lexsort((term, owner))
        owner, term = owner[order], term[order]
        new = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (term[1:] != term[:-1]))) if len(term) else order
        docs.append(owner[new])
        terms.append(term[new])
        counts.append(np.diff(np.append(new, len(term))))
    if not docs:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(docs), np.concatenate(terms), np.concatenate(counts)


def related_terms(sample: Sample) -> np.ndarray:
    """Sorted hashes of the terms whose presence in a text depends on its label."""
    docs, terms, _ = term_counts(sample.texts)
    if not len(terms):
        return np.zeros(0, np.uint64)
    names, place = np.unique(terms, return_inverse=True)
    with_one = np.bincount(place, sample.labels[docs], len(names))
    total, ones, n = np.bincount(place, minlength=len(names)), sample.labels.sum(), len(sample.labels)
    spread = total * (n - total) * ones * (n - ones)
    chi = n * (with_one * n - total * ones) ** 2 / np.maximum(spread, 1)
    return names[(chi >= max(RELATED, EXPLAINED * n)) & (total >= LEAST_TEXTS)]


class ExampleIndex:
    """Block-max inverted index of the labelled examples."""

    def __init__(self, sample: Sample, vocabulary: np.ndarray, idf: np.ndarray):
        self.vocabulary, self.idf = vocabulary, idf
        docs, terms, weights = self.vectors(sample.texts)
        # examples with the same leading term share blocks, which keeps the bounds tight
        lead = np.full(len(sample.ids), len(vocabulary))
        np.minimum.at(lead, docs, terms)
        order = np.argsort(lead, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.ids, self.labels = [sample.ids[i] for i in order], sample.labels[order]
        ones = sample.labels.mean() if len(sample.labels) else 0.5
        scale = (sample.share / max(ones, 1e-9), (1 - sample.share) / max(1 - ones, 1e-9))
        self.votes = np.where(self.labels == 1, *scale)
        silent = self.votes[np.bincount(place[docs], minlength=len(order)) == 0], self.labels[np.bincount(place[docs], minlength=len(order)) == 0]
        self.prior = float((silent[0] @ silent[1] + sample.share) / (silent[0].sum() + 1))
        self.blocks = -(-len(order) // BLOCK)
        by_term = np.lexsort((place[docs], terms))
        self.examples, self.weights = place[docs][by_term], weights[by_term]
        cells = terms[by_term] * self.blocks + self.examples // BLOCK
        self.start = np.searchsorted(cells, np.arange(len(vocabulary) * self.blocks + 1))
        self.most = np.zeros(len(vocabulary) * self.blocks)
        np.maximum.at(self.most, cells, self.weights)
        self.most = self.most.reshape(len(vocabulary), self.blocks)

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, term and weight of the TF-IDF vectors, each of length one."""
        docs, terms, counts = term_counts(texts, self.vocabulary)
        weights = (1 + np.log(counts)) * self.idf[terms]
        norm = np.sqrt(np.bincount(docs, weights**2, len(texts)))
        return docs, terms, weights / norm[docs]

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k examples of highest cosine above zero, and their cosines; ties go to the earlier example."""
        bounds = weights @ self.most[terms]
        found, scores, least = np.zeros(0, np.int64), np.zeros(0), 0.0
        for block in np.argsort(-bounds, kind="stable").tolist():
            if bounds[block] <= 0 or bounds[block] < least - 1e-9:
                break
            own = np.zeros(BLOCK)
            for term, weight in zip(terms.tolist(), weights.tolist()):
                cell = term * self.blocks + block
                a, b = self.start[cell], self.start[cell + 1]
                own[self.examples[a:b] - block * BLOCK] += weight * self.weights[a:b]
            hit = np.flatnonzero(own > 0)
            found, scores = np.append(found, hit + block * BLOCK), np.append(scores, own[hit])
            if len(found) > k:
                best = np.lexsort((found, -np.round(scores, 9)))[:k]
                found, scores = found[best], scores[best]
                least = scores[-1]
        return found, scores

    def judge(self, texts: pa.Array, k: int) -> Iterator[tuple[float, list]]:
        """Score and evidence (ids of the nearest examples) of each text."""
        docs, terms, weights = self.vectors(texts)
        ends = np.searchsorted(docs, np.arange(len(texts) + 1))
        for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
            if a == b:
                yield self.prior, []
                continue
            found, scores = self.nearest(terms[a:b], weights[a:b], k)
            votes = scores * self.votes[found]
            # one vote for the prior keeps scores from few or distant examples moderate
            least = 0.1 * self.votes.min(initial=1)
            yield float((votes @ self.labels[found] + least * self.prior) / (votes.sum() + least)), [self.ids[i] for i in found]


def build_index(docs: DataFrame, labels: DataFrame, label: str = "toxic", learn_from=None, text: str = "text") -> ExampleIndex:
    """Index of a bounded sample of labelled texts; `learn_from` restricts the labels used.

    Document frequencies are counted over every row of `docs`.
    """
    sample = labelled_sample(docs, labels, label, learn_from, EXAMPLES, EXAMPLE_BYTES)
    vocabulary = related_terms(sample)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(len(vocabulary), np.int64), 0
        for batch in batches:
            total += np.bincount(term_counts(batch["text"], vocabulary)[1], minlength=len(vocabulary))
            rows += len(batch)
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, len(total)), pa.int32()), pa.array([rows, *total], pa.int64())], names=["term", "texts"])

    counted = docs.select(F.col(text).alias("text")).mapInArrow(frequencies, "term int, texts long").groupBy("term").agg(F.sum("texts"))
    seen = dict(counted.collect())  # one row for each term of the vocabulary
    idf = np.log((seen.get(-1, 0) + 1) / (np.array([seen.get(i, 0) for i in range(len(vocabulary))]) + 1)) + 1
    return ExampleIndex(sample, vocabulary, idf)


def score_toxicity(docs: DataFrame, index: ExampleIndex, carry: Sequence[str] = (), neighbours: int = NEIGHBOURS, text: str = "text") -> DataFrame:
    """`carried` (a struct of the columns named in `carry`), score (0 to 1) and evidence (ids of examples) for each row.

    A text without any term of the index, as a null or empty one, scores as the
    labelled examples without such terms do.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)
    carried = F.struct(*[F.col(c) for c in carry]) if carry else F.struct(F.lit(None).cast("int").alias("none"))
    given = docs.select(carried.alias("carried"), F.col(text).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, evidence = zip(*shared.value.judge(batch["text"], neighbours)) if len(batch) else ((), ())
            yield pa.RecordBatch.from_arrays([batch["carried"], pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))],
                                             names=["carried", "score", "evidence"])

    return given.mapInArrow(score, f"carried {given.schema['carried'].dataType.simpleString()}, score double, evidence array<long>")


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """The toxicity score of every document, learned from four fifths of the labels; the rest is marked as held out."""
    docs, fifth = read(spark, location, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5
    index = build_index(docs, read(spark, location, "labels"), learn_from=fifth != 0)
    scored = score_toxicity(docs, index, carry=["doc_id"]).select("carried.doc_id", "score", "evidence")
    return scored.select("doc_id", (fifth == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
