"""Byte-pair encoding and decoding with a published vocabulary.

A word is a row of symbols. A segment tree over its adjacent pairs holds each
pair's merge rank and position, so the root is always the leftmost pair of the
lowest rank. Applying it changes three leaves at most, in logarithmic time,
until no pair is left that the vocabulary merges. Each task encodes a word once,
many new words at a time: row by row, their trees are one numpy table.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendlake.llm.frames import read
from lendlake.llm.word_ids import WordIds, gather

_NONE = 1 << 62
_SHIFT = 24
#: Symbols that words merged together are padded to; longer ones are merged singly. And how many symbols are merged together.
_WIDTHS, _TOGETHER = (2, 4, 8, 16, 32, 64, 128), 1 << 18
#: Text of these characters only is its own NFC form, and splits into words at str.split().
_LATIN = re.compile("[\t-\r -ɏ]*")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else the next from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


def merge_pairs(symbols: list[int], ranks: dict[int, int], merged: Sequence[int]) -> list[int]:
    """Apply merges to one word, always the leftmost pair of the lowest rank, until none is left.

    `ranks` gives the rank of each mergeable pair, under the key of pair_key(),
    and `merged` the symbol that each rank makes.
    """
    n = len(symbols)
    if n < 2:
        return symbols
    size = 1 << (n - 2).bit_length()
    find = ranks.get
    leaves = [_NONE if (rank := find(a << _SHIFT | b)) is None else rank * n + i
              for i, (a, b) in enumerate(zip(symbols, symbols[1:]))]
    tree = [_NONE] * size + leaves + [_NONE] * (size - n + 1)
    for k in range(size - 1, 0, -1):
        a, b = tree[2 * k], tree[2 * k + 1]
        tree[k] = a if a < b else b
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    while (root := tree[1]) != _NONE:
        i = root % n
        j = after[i]
        k = after[i] = after[j]
        symbols[i], symbols[j] = merged[root // n], -1
        changed = [(i, _NONE)]
        if k < n:
            before[k] = i
            rank = find(symbols[i] << _SHIFT | symbols[k])
            changed = [(j, _NONE), (i, _NONE if rank is None else rank * n + i)]
        h = before[i]
        if h >= 0:
            rank = find(symbols[h] << _SHIFT | symbols[i])
            changed.append((h, _NONE if rank is None else rank * n + h))
        for leaf, value in changed:
            at = size + leaf
            while tree[at] != value:
                tree[at] = value
                if at == 1:
                    break
                other = tree[at ^ 1]
                if other < value:
                    value = other
                at >>= 1
    return [s for s in symbols if s >= 0]


def merge_words(symbols: np.ndarray, keys: np.ndarray, ranks: np.ndarray, merged: np.ndarray) -> np.ndarray:
    """merge_pairs() for many words at once: one word a row, followed by -1. Symbols merged into others become -1.

    `keys` has the mergeable pairs in ascending order, and `ranks` their ranks.
    """
    count, width = symbols.shape
    size = 1 << max(width - 2, 0).bit_length()
    symbols = np.concatenate([symbols, np.full((count, 2), -1)], 1)  # two places that stand for no neighbour

    def leaf(row: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        left, right = symbols[row, a], symbols[row, b]
        key = left << _SHIFT | right
        found = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        return np.where((left >= 0) & (right >= 0) & (keys[found] == key), ranks[found] * size + a, _NONE)

    rows, places = np.arange(count), np.arange(width)
    tree = np.full((count, 2 * size), _NONE)
    tree[:, size:size + width - 1] = leaf(rows[:, None], places[None, :-1], places[None, 1:])
    for level in range(size.bit_length() - 1, 0, -1):
        low = 1 << (level - 1)
        tree[:, low:2 * low] = np.minimum(tree[:, 2 * low:4 * low:2], tree[:, 2 * low + 1:4 * low:2])
    after = np.tile(np.append(places + 1, [width, width]), (count, 1))
    before = np.tile(np.append(places - 1, [width + 1, width + 1]), (count, 1))
    before[:, 0] = width + 1
    while len(rows := rows[tree[rows, 1] != _NONE]):
        i, rank = tree[rows, 1] % size, tree[rows, 1] // size
        j = after[rows, i]
        k, h = after[rows, j], before[rows, i]
        symbols[rows, i], symbols[rows, j] = merged[rank], -1
        after[rows, i], before[rows, k] = k, i
        first = h == width + 1
        changed = [(j, np.full(len(rows), _NONE)), (i, leaf(rows, i, k)), (np.where(first, i, h), leaf(rows, np.where(first, i, h), np.where(first, k, i)))]
        for place, value in changed:
            at = size + np.minimum(place, size - 1)
            tree[rows, at] = np.where(place < size, value, tree[rows, at])
            while at[0] > 1:  # all leaves are equally deep
                at = at >> 1
                tree[rows, at] = np.minimum(tree[rows, 2 * at], tree[rows, 2 * at + 1])
    return symbols[:, :width]


def pair_key(a: int, b: int) -> int:
    return a << _SHIFT | b


class Encoder:
    """Token ids of texts under a tokenizer file of lower-cased words with an end-of-word mark."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        if model["type"] != "BPE" or not model["end_of_word_suffix"]:
            raise ValueError("the tokenizer file must hold a BPE model with an end-of-word suffix")
        self.vocab, self.end = model["vocab"], model["end_of_word_suffix"]
        self.ranks = {pair_key(self.vocab[a], self.vocab[b]): rank for rank, (a, b) in enumerate(model["merges"])}
        self.merged = np.array([self.vocab[a + b] for a, b in model["merges"]])
        self.pairs = np.array(sorted(self.ranks))
        self.pair_ranks = np.array([self.ranks[key] for key in self.pairs.tolist()])
        characters = byte_symbols()
        self.inner, self.last = (np.full(max(map(ord, characters)) + 1, -1) for _ in range(2))
        for c in characters:
            self.inner[ord(c)], self.last[ord(c)] = self.vocab[c], self.vocab[c + self.end]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.any_special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.symbols, self.library = characters, Tokenizer.from_str(definition)
        self.table = WordIds(self.encode_keys)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words whose bytes are written as symbols, one after the other, and where each word's begin."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        starts = np.concatenate([[0], np.cumsum(lengths)])
        symbols = self.inner[codes]
        symbols[starts[1:] - 1] = self.last[codes[starts[1:] - 1]]
        for longest in _WIDTHS:
            few = np.flatnonzero((lengths > longest // 2) & (lengths <= longest) & (lengths > 1))
            for some in np.array_split(few, -(-len(few) * longest // _TOGETHER)) if len(few) else []:
                places = starts[some][:, None] + np.arange(longest)
                inside = np.arange(longest) < lengths[some][:, None]
                given = np.where(inside, symbols[np.minimum(places, len(symbols) - 1)], -1)
                symbols[places[inside]] = merge_words(given, self.pairs, self.pair_ranks, self.merged)[inside]
        for n in np.flatnonzero(lengths > _WIDTHS[-1]):
            ids = merge_pairs(symbols[starts[n]:starts[n + 1]].tolist(), self.ranks, self.merged.tolist())
            symbols[starts[n]:starts[n + 1]] = np.array(ids + [-1] * (lengths[n] - len(ids)))
        kept = symbols >= 0
        return symbols[kept].astype(np.int32), np.concatenate([[0], np.cumsum(kept)])[starts]

    def chunk(self, chunk: str) -> list[str]:
        """The words of a piece without white space, their bytes written as symbols."""
        if chunk.isascii() and chunk.isprintable():
            return self.split.findall(chunk)
        return ["".join(self.symbols[b] for b in w.encode()) for w in self.split.findall(chunk)]

    def keys(self, text: str) -> list[str]:
        """A text without special tokens as pieces that are encoded on their own: Latin ones, or words after a blank."""
        if _LATIN.fullmatch(text):
            return text.lower().split()
        return [f" {word}" for word, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))]

    def all_keys(self, text: str) -> list[str]:
        """As keys(), with special tokens after a NUL, which no other key starts with."""
        if "<" not in text:
            return self.keys(text)
        keys, at = [], 0
        for special in self.any_special.finditer(text):
            keys += [*self.keys(text[at:special.start()]), f"\0{special[0]}"]
            at = special.end()
        return keys + self.keys(text[at:])

    def encode_keys(self, keys: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """For WordIds."""
        special = [key for key in keys if key[0] == "\0"]
        keys = [key for key in keys if key[0] != "\0"]
        words = [[key[1:]] if key[0] == " " else self.chunk(key) for key in keys]
        coded = pa.array(chain.from_iterable(words), pa.string()).dictionary_encode()
        ids, before = gather(*self.merge(coded.dictionary.to_pylist()), coded.indices.to_numpy())
        counts = np.diff(before[np.cumsum([0, *map(len, words)])])
        return keys + special, np.append(ids, [self.special[key[1:]] for key in special]).astype(np.int32), np.append(counts, [1] * len(special)).astype(np.int64)

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        keys = [self.all_keys(text) if text else [] for text in texts]
        ids, before = self.table.of(pa.array(chain.from_iterable(keys), pa.string()))
        return pa.ListArray.from_arrays(pa.array(before[np.cumsum([0, *map(len, keys)])], pa.int32()), pa.array(ids))


class Decoder:
    """Texts of token ids: the tokens, joined by one space where the file names no decoder of its own."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        if spec["decoder"] is not None:
            raise ValueError("only tokenizer files without a decoder are supported")
        tokens = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.tokens = pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.string())

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Ids that the file doesn't know are left out; null counts as no ids."""
        flat = ids.flatten()
        known = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(self.tokens)))
        words = self.tokens.take(pc.if_else(known, flat, None))
        kept = np.concatenate([[0], np.cumsum(words.is_valid().to_numpy(zero_copy_only=False))])
        ends = np.cumsum(np.concatenate([[0], pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)]))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(kept[ends], pa.int32()), words.drop_null()), " ")


_BUILT: dict[tuple[type, str], object] = {}


def _built(kind: type, definition: str):
    """One encoder or decoder per Python worker, kept between tasks."""
    if (kind, definition) not in _BUILT:
        for other in [key for key in _BUILT if key[1] != definition]:
            del _BUILT[other]
        _BUILT[kind, definition] = kind(definition)
    return _BUILT[kind, definition]


def _definition(spark: SparkSession, tokenizer: str | None):
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, tokenizer: str | None = None, carry: Sequence[str] = (), text: str = "text",
                 decode: bool = False) -> DataFrame:
    """Token ids of every whole text, as the tokenizer file defines them, without added start or end tokens.

    `tokenizer` is the path of the file, by default word_bpe_49k.json in the
    folder that the environment variable TOKENIZER_DIR names; it is read on the
    driver. Returns one row for each row of `docs`: `carried` (a struct of the
    columns named in `carry`) and ids (array of int). Null and empty texts have
    no ids. Special tokens written out in a text become their own ids. With
    `decode`, a column `decoded` holds what decode_ids() would add, from the
    same pass over the texts.
    """
    shared = _definition(docs.sparkSession, tokenizer)
    carried = F.struct(*[F.col(c) for c in carry]) if carry else F.struct(F.lit(None).cast("int").alias("none"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _built(Encoder, shared.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = encoder.encode(part["text"].to_pylist())
                columns = [part["carried"], ids]
                if decode:
                    columns.append(_built(Decoder, shared.value).decode(ids))
                yield pa.RecordBatch.from_arrays(columns, names=["carried", "ids", "decoded"][:len(columns)])
        encoder.table.clear()

    given = docs.select(carried.alias("carried"), F.col(text).alias("text"))
    return given.mapInArrow(encode, f"carried {given.schema['carried'].dataType.simpleString()}, ids array<int>" + ", decoded string" * decode)


def decode_ids(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """`encoded` with a column `decoded`: the text of each row's ids. Null or no ids give an empty text."""
    shared = _definition(encoded.sparkSession, tokenizer)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _built(Decoder, shared.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, decoder.decode(batch["ids"])], names=[*batch.schema.names, "decoded"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{columns}, decoded string")


def token_digests(spark: SparkSession, location: str) -> DataFrame:
    """For every document: its number of tokens and digests of its ids and of the text they decode to."""
    tokens = encode_texts(read(spark, location, "documents"), carry=["doc_id"], decode=True)
    return tokens.select("carried.doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))
