"""Token ids of a corpus in compressed files that give out single documents.

A file is a row of independent zstandard frames, one for each document, in the
ascending order of their ids. It ends with a seek table: the size and checksum
of every frame. A reader finds a document there and decompresses that frame
alone. The layout is zstandard's published seekable format, so ordinary
zstandard tools read the files too. Every number is little-endian.

    frame 0      how many documents have no id (64 bits), then the ids of all documents (64 bits each)
    frame 1...   the token ids of one document, 32 bits each
    seek table   in a frame that decompressors skip: for each frame its size, its decompressed size and the low half of the
                 xxh64 hash of its content; then the number of frames, a flag and a mark (32, 8 and 32 bits)
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendlake.llm.frames import read
from lendlake.llm.word_ids import WordIds
from lendlake.sinks.paths import discard, fresh_dir, materialize

#: Id that ends every document.
END = 0
#: Compressed size at which a file is full. A file is one value in memory while it is written or read.
FILE_BYTES = 16 << 20
#: With this many files at most, every task gets the list of them (16 bytes each); with more, the list is joined.
MOST_SENT = 1_000_000
#: The last bytes of every file: the flag for checksums and the mark of a seek table.
TAIL = b"\x80" + struct.pack("<I", 0x8F92EAB1)
SKIPPED_FRAME = 0x184D2A5E

# Byte-level encoders never join a character with white space after it, nor a letter with a following character that is
# none. Texts of Latin letters are cut at both borders, which leaves few different pieces, others at the first.
_LATIN = re.compile("[^\u0250-\U0010ffff]*")
_LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
_LATIN_PIECE = re.compile(rf"\s*[^\s{_LETTERS}]*[{_LETTERS}]+|\s*[^\s{_LETTERS}]+|\s+")
_PIECE = re.compile(r"\s*\S+|\s+")
_PLAIN_PIECE = re.compile(r" \S+")
#: A border where long texts are cut, and how many characters they are cut into.
_BORDER, _LONG = re.compile(r"\S(?=[ \n])"), 1 << 20
#: Pieces that are encoded as one text.
_JOINED = 1000
#: Texts whose pieces are held at once. The pieces take many times the room of the texts.
PART = 100


class TextEncoder:
    """Ids of texts under a byte-level tokenizer file, each different piece encoded once.

    Special tokens written out in a text become their own ids.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        blank, vocabulary = self.tokenizer.encode(" ").tokens[0], self.tokenizer.get_vocab()
        self.starts_blank = np.zeros(max(vocabulary.values()) + 1, bool)
        self.starts_blank[[id for token, id in vocabulary.items() if token.startswith(blank)]] = True
        # texts with these aren't cut; the last four are white space to Python, but not to encoders
        whole = [*(token.content for token in self.tokenizer.get_added_tokens_decoder().values()), *"\x1c\x1d\x1e\x1f"]
        self.whole = re.compile("|".join(map(re.escape, whole)))
        self.table = WordIds(self.encode_pieces)

    def library(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_pieces(self, pieces: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """For WordIds. Pieces whose only white space is a blank at the start are joined: an id with a blank starts the next one."""
        plain, others = [], []
        for piece in pieces:
            (plain if _PLAIN_PIECE.fullmatch(piece) else others).append(piece)
        joined = self.library(["".join(plain[at:at + _JOINED]) for at in range(0, len(plain), _JOINED)])
        ids, other_ids = np.fromiter(chain.from_iterable(joined), np.int32), self.library(others)
        counts = np.diff(np.flatnonzero(self.starts_blank[ids]), append=len(ids)) if plain else []
        return (plain + others, np.concatenate([ids, np.fromiter(chain.from_iterable(other_ids), np.int32)]),
                np.concatenate([counts, np.fromiter(map(len, other_ids), np.int64)]).astype(np.int64))

    def pieces(self, text: str) -> list[str]:
        if self.whole.search(text):
            return [text]
        return (_LATIN_PIECE if _LATIN.fullmatch(text) else _PIECE).findall(text)

    def long(self, text: str) -> np.ndarray:
        parts, at = [], 0
        while at < len(text):
            border = _BORDER.search(text, at + _LONG)
            end = border.end() if border else len(text)
            parts += self.encode([text[at:end]], whole=True)
            at = end
        return np.concatenate(parts)

    def encode(self, texts: Sequence[str], whole: bool = False) -> list[np.ndarray]:
        """Ids of each text. Long texts are encoded part by part, unless they are to be taken `whole`."""
        long = {n: self.long(text) for n, text in enumerate(texts) if len(text) > _LONG and not whole and not self.whole.search(text)}
        pieces = [[] if n in long else self.pieces(text) for n, text in enumerate(texts)]
        ids, before = self.table.of(pa.array(chain.from_iterable(pieces), pa.string()))
        ends = before[np.cumsum([0, *map(len, pieces)])]
        return [long[n] if n in long else ids[a:b] for n, (a, b) in enumerate(zip(ends, ends[1:]))]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> TextEncoder:
    """One encoder for each Python worker; tasks empty its table when they end."""
    return TextEncoder(definition)


def checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def compressed(batches: Iterator[pa.RecordBatch], encoder: TextEncoder) -> Iterator[pa.RecordBatch]:
    """Encode and compress the texts of batches (id, text), PART of them at a time."""
    press = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        for at in range(0, len(batch), PART):
            part = batch.slice(at, PART)
            ids = encoder.encode([text or "" for text in part["text"].to_pylist()])
            contents = [np.append(i, END).astype("<u4").tobytes() for i in ids]
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array([len(c) for c in contents], pa.int64()), pa.array(map(checksum, contents), pa.int64()),
                 pa.array(map(press.compress, contents), pa.binary())], names=["id", "size", "checksum", "frame"])


def encode_frames(docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One compressed frame for each document: id, size (decompressed, in bytes), checksum and frame."""
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())  # one vocabulary, whatever the corpus

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        encoder = _encoder(shared.value)
        yield from compressed(batches, encoder)
        encoder.table.clear()

    given = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    return given.mapInArrow(encoded, "id long, size long, checksum long, frame binary")


def build_file(ids: Sequence[int | None], sizes: Sequence[int], checksums: Sequence[int], frames: Sequence[bytes]) -> bytes:
    """The content of one file, but for its TAIL. Documents without an id must come first."""
    missing = sum(i is None for i in ids)
    names = np.array([missing, *[i or 0 for i in ids]], "<i8").tobytes()
    first = zstandard.ZstdCompressor(level=3).compress(names)
    table = np.array([[len(first), *map(len, frames)], [len(names), *sizes], [checksum(names), *checksums]], "<u4").T.tobytes()
    head = struct.pack("<II", SKIPPED_FRAME, len(table) + 4 + len(TAIL))
    return b"".join([first, *frames, head, table, struct.pack("<I", len(frames) + 1)])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, id: str = "doc_id", text: str = "text",
                      file_bytes: int = FILE_BYTES) -> str:
    """Encode every whole text, end it with END, and write the ids to files below `folder`, which must not exist yet.

    Files in the order of their names hold the documents in ascending order of
    `id` (a whole number), those without an id first. Null and empty texts have
    END alone. Rows that repeat an id are documents of their own, in the order
    of their sizes and checksums. An empty table gives no documents. Other
    columns are left out. Spark's own writer commits the files, so lost tasks
    are written again and leave nothing behind.
    """
    frames, path = materialize(encode_frames(docs, tokenizer, id, text), "token-frames")
    total = frames.agg(F.sum(F.length("frame"))).first()[0] or 0
    order = ["id", "size", "checksum"]

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[list] = [[], [], [], []]
        held = 0
        for batch in batches:
            for row in zip(*[column.to_pylist() for column in batch.columns]):
                if held and held + len(row[3]) > file_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([build_file(*rows)], pa.binary())], names=["content"])
                    rows, held = [[], [], [], []], 0
                for column, value in zip(rows, row):
                    column.append(value)
                held += len(row[3])
        if rows[0]:
            yield pa.RecordBatch.from_arrays([pa.array([build_file(*rows)], pa.binary())], names=["content"])

    ordered = frames.repartitionByRange(max(1, -(-total // file_bytes)), *order).sortWithinPartitions(*order)
    # each content is one line of a file of its own, and the line's end is the file's tail
    (ordered.mapInArrow(files, "content binary").select(F.col("content").cast("string"))
     .write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1").option("lineSep", TAIL.decode("latin-1")).text(folder))
    discard(docs.sparkSession, path)
    return folder


def seek_table(content: bytes) -> np.ndarray:
    """Size, decompressed size and checksum of every frame of a file."""
    if content[-len(TAIL):] != TAIL:
        raise ValueError("the file has no seek table")
    end = len(content) - len(TAIL) - 4
    count = struct.unpack_from("<I", content, end)[0]
    return np.frombuffer(content, "<u4", 3 * count, end - 12 * count).reshape(count, 3).astype(np.int64)


def documents_in(content: bytes, wanted: Sequence[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """Id, first token's place in the file and content of each document of a file, or of those `wanted`.

    Only the frames of these documents are decompressed. Raises ValueError if one fails its checksum.
    """
    table = seek_table(content)
    places = np.concatenate([[0], np.cumsum(table[:, 0])])
    view, unpress = memoryview(content), zstandard.ZstdDecompressor()

    def frame(n: int) -> bytes:
        found = unpress.decompress(view[places[n]:places[n + 1]], max_output_size=int(table[n, 1]))
        if checksum(found) != table[n, 2]:
            raise ValueError(f"frame {n} is damaged")
        return found

    missing, *ids = np.frombuffer(frame(0), "<i8").tolist()
    starts = np.concatenate([[0], np.cumsum(table[1:, 1] // 4)]).tolist()
    chosen = range(len(ids)) if wanted is None else [n for n in np.flatnonzero(np.isin(ids, wanted)).tolist() if n >= missing]
    for n in chosen:
        yield None if n < missing else ids[n], starts[n], frame(n + 1)


def read_token_files(spark: SparkSession, folder: str, ids: Sequence[int] | None = None) -> DataFrame:
    """The documents in files of write_token_files(), or those of the given ids: id, start, n_tokens and tokens.

    start counts the tokens of all documents before this one. tokens holds the
    ids as 32-bit numbers: numpy.frombuffer(tokens, "<u4").
    """
    found = spark.read.format("binaryFile").load(folder).where("length > 0")
    number = [F.regexp_extract("path", r"part-(\d+)-.*-c(\d+)", g).cast("int") for g in (1, 2)]
    found = found.select(F.struct(*number).alias("file"), "content")
    kind = found.schema["file"].dataType.simpleString()

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = [int(seek_table(c.as_py())[1:, 1].sum()) // 4 for c in batch["content"]]
            yield pa.RecordBatch.from_arrays([batch["file"], pa.array(totals, pa.int64())], names=["file", "total"])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["file"], batch["content"]):
                rows, held = [], 0
                for row in documents_in(content.as_py(), ids):
                    rows.append(row)
                    held += len(row[2])
                    if held > 8 << 20:
                        yield _documents(file, rows)
                        rows, held = [], 0
                yield _documents(file, rows)

    # one row for each file, not for each document
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = found.mapInArrow(sizes, f"file {kind}, total long").select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    starts = F.broadcast(starts) if found.count() <= MOST_SENT else starts
    rows = found.mapInArrow(documents, f"file {kind}, id long, start long, tokens binary")
    return rows.join(starts, "file").select("id", (F.col("start") + F.col("before")).alias("start"),
                                            (F.length("tokens") / 4).cast("long").alias("n_tokens"), "tokens")


def _documents(file: pa.Scalar, rows: list[tuple]) -> pa.RecordBatch:
    ids, starts, tokens = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array([file.as_py()] * len(rows), file.type), pa.array(ids, pa.int64()),
                                       pa.array(starts, pa.int64()), pa.array(tokens, pa.binary())], names=["file", "id", "start", "tokens"])


def token_file_digests(spark: SparkSession, location: str) -> DataFrame:
    """Write all documents as token files, read these back, and give every document's place, length and checksum in them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = write_token_files(read(spark, location, "documents"), fresh_dir(spark, "token-files"), tokenizer)
    return read_token_files(spark, folder).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
