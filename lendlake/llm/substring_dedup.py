"""Removal of long word passages that occur more than once in a corpus.

A difference cover is a small set of residues such that any two positions can
be moved by the same few words onto residues of the set. Short anchor windows
are hashed at those positions only. Two equal passages of `window` words always
share an anchor at the same place in both, so a passage without a repeated
anchor is unique, and only the passages around repeated anchors are then hashed
in full, at every position.

Documents are dealt into groups of bounded size. A group sends each of its
distinct hashes once, packed by hash range, and learns which of them other
groups hold as well. A passage that a third of all documents share thus costs
one entry per group, not one per occurrence.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.frames import dealt, group_count, read
from lendlake.llm.wordhash import SPACED, Words, windows, word_slices

_PARCELS = "range int, grp int, hashes binary"


@lru_cache
def difference_cover(period: int) -> tuple[int, ...]:
    """A smallest set of residues whose pairwise differences make every residue modulo `period`."""
    for size in range(1, period + 1):
        for rest in combinations(range(1, period), size - 1):
            cover = (0, *rest)
            if len({(a - b) % period for a in cover for b in cover}) == period:
                return cover
    raise ValueError("period must be positive")


def _anchors(words: Words, window: int, period: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the anchor windows at the positions of the cover."""
    starts, hashes = windows(words, window - period + 1)
    chosen = np.isin(np.arange(period), difference_cover(period))[words.offsets()[starts] % period]
    return starts[chosen], hashes[chosen]


def _parcels(group: int, hashes: np.ndarray, ranges: int) -> pa.Table:
    """The group's distinct hashes, one row for each hash range."""
    hashes = np.unique(hashes)
    # unique() sorts, so each range is one contiguous piece
    width = (1 << 64) // ranges + 1
    cuts = np.searchsorted(hashes, np.array([i * width for i in range(ranges)], np.uint64))
    pieces = [(i, p.tobytes()) for i, p in enumerate(np.split(hashes, cuts[1:])) if len(p)]
    return pa.table({"range": pa.array([i for i, _ in pieces], pa.int32()),
                     "grp": pa.array([group] * len(pieces), pa.int32()),
                     "hashes": pa.array([b for _, b in pieces], pa.binary())})


def _common(table: pa.Table) -> pa.Table:
    """For each group with hashes in one range, those that another group has too."""
    parts = [np.frombuffer(b, np.uint64) for b in table["hashes"].to_pylist()]
    merged = np.sort(np.concatenate(parts))
    shared = np.unique(merged[1:][merged[1:] == merged[:-1]])
    kept = [p[np.isin(p, shared, assume_unique=True)].tobytes() for p in parts]
    return table.set_column(2, "hashes", pa.array(kept, pa.binary())).filter(pa.array([bool(k) for k in kept]))


def _known(table: pa.Table) -> np.ndarray:
    return np.unique(_joined([np.frombuffer(b, np.uint64) for b in table["hashes"].to_pylist()]))


def _repeated(hashes: np.ndarray, elsewhere: np.ndarray) -> np.ndarray:
    """Marks hashes that occur twice here or in another group."""
    ordered = np.sort(hashes)
    return np.isin(hashes, np.union1d(elsewhere, ordered[1:][ordered[1:] == ordered[:-1]]))


def _joined(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *arrays])


def _extended(slices: list[Words], elsewhere: np.ndarray, window: int, period: int) -> np.ndarray:
    """Hashes of the full windows that hold a repeated anchor."""
    anchors = [_anchors(w, window, period) for w in slices]
    flags = _repeated(_joined([h for _, h in anchors]), elsewhere)
    found, at = [], 0
    for words, (starts, _) in zip(slices, anchors):
        seen = np.zeros(len(words.hashes) + window, np.int32)
        seen[starts[flags[at:at + len(starts)]] + 1] = 1
        at += len(starts)
        seen = np.cumsum(seen)
        first, hashes = windows(words, window)
        found.append(hashes[seen[first + period] > seen[first]])
    return _joined(found)


def _covered(slices: list[Words], elsewhere: np.ndarray, window: int) -> list[np.ndarray]:
    """For each slice, marks the words inside a repeated window."""
    found = [windows(w, window) for w in slices]
    flags = _repeated(_joined([h for _, h in found]), elsewhere)
    marks, at = [], 0
    for words, (first, _) in zip(slices, found):
        first, at = first[flags[at:at + len(first)]], at + len(first)
        edge = np.zeros(len(words.hashes) + 1, np.int32)
        edge[first] += 1
        edge[first + window] -= 1
        marks.append(np.cumsum(edge)[:-1] > 0)
    return marks


def remove_repeated_passages(docs: DataFrame, window: int = 35, period: int = 21, text: str = "text", id: str = "doc_id") -> DataFrame:
    """Each document without the words of any `window`-word passage that also starts somewhere else.

    Words are runs without ASCII white space. Every occurrence of a repeated
    passage goes, the first one included, and passages are judged on the input.
    Returns the id column, n_words and n_removed (long) and kept_text (the
    remaining words joined by one space), one row for each input row.

    A null or empty text has no words and gives an empty kept_text. Rows that
    repeat an id, or have none, are documents of their own. Other columns of
    `docs` are ignored, whatever their names.
    """
    if not 0 < period <= window:
        raise ValueError("period must be between 1 and window")
    groups = group_count(docs, text)
    texts = docs.select(dealt(id, groups).alias("grp"), F.col(id).alias("id"), F.col(text).alias("text"))

    def send_anchors(table: pa.Table) -> pa.Table:
        found = [_anchors(w, window, period)[1] for w in word_slices(table["text"], SPACED)]
        return _parcels(table["grp"][0].as_py(), _joined(found), groups)

    def send_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        slices = list(word_slices(table["text"], SPACED))
        return _parcels(table["grp"][0].as_py(), _extended(slices, _known(answers), window, period), groups)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        slices = list(word_slices(table["text"], SPACED))
        marks = _covered(slices, _known(answers), window)
        n_words, n_removed, kept = [], [], []
        for words, mark in zip(slices, marks):
            data = words.data.tobytes()
            for a, b in zip(words.first[:-1], words.first[1:]):
                gone = mark[a:b]
                pieces = data[words.starts[a]:words.ends[b - 1]].split() if b > a else []
                n_words.append(int(b - a))
                n_removed.append(int(gone.sum()))
                kept.append(b" ".join(compress(pieces, ~gone) if n_removed[-1] else pieces).decode())
        return pa.table({"id": table["id"], "n_words": pa.array(n_words, pa.int64()),
                         "n_removed": pa.array(n_removed, pa.int64()), "kept_text": pa.array(kept, pa.string())})

    def common(parcels: DataFrame) -> DataFrame:
        return parcels.groupBy("range").applyInArrow(_common, _PARCELS)

    by_group = texts.groupBy("grp")
    anchors = common(by_group.applyInArrow(send_anchors, _PARCELS))
    full = common(by_group.cogroup(anchors.groupBy("grp")).applyInArrow(send_windows, _PARCELS))
    id_type = docs.select(id).schema[0].dataType.simpleString()
    cleaned = by_group.cogroup(full.groupBy("grp")).applyInArrow(cut, f"id {id_type}, n_words long, n_removed long, kept_text string")
    return cleaned.withColumnRenamed("id", id)


def passage_digests(spark, location: str) -> DataFrame:
    """For every document: its words, those removed as repeated 35-word passages, and a digest of what is kept."""
    kept = remove_repeated_passages(read(spark, location, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
