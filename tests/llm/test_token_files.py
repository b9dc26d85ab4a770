"""Files of token ids: against the tokenizers library and an ordinary zstandard reader, on small made-up texts."""

import glob
import os
import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from lendlake.llm import token_files

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
#: Letters, digits and white space of many kinds, a control character, and marks that encoders treat apart.
CHARACTERS = "²½_ªßab c\n\t  \0 '\x1c\x85  　​éstd1٣५!,.漢字🙂Ġ"


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(TOKENIZER)


@pytest.mark.parametrize("long", [1 << 20, 30])
def test_pieces_give_the_ids_of_whole_texts(library, monkeypatch, long):
    rng = random.Random(5)
    texts = ["".join(rng.choices(CHARACTERS, k=rng.randrange(60))) for _ in range(5000)] + ["a<|endoftext|> b", "", "word " * 99]
    monkeypatch.setattr(token_files, "_LONG", long)
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = token_files.TextEncoder(file.read())
    found = encoder.encode(texts) if long > 30 else [encoder.encode([text])[0] for text in texts]
    for text, ids, expected in zip(texts, found, library.encode_batch(texts, add_special_tokens=False)):
        assert ids.tolist() == expected.ids, ascii(text)


def _ids(library, text):
    return [*library.encode(text or "", add_special_tokens=False).ids, token_files.END]


@pytest.mark.parametrize("file_bytes", [400, 1 << 20])
def test_documents_come_back_in_order(spark, scratch_dir, library, file_bytes):
    rows = [(i, f"text number {i}, " * (i % 7), "clash") for i in range(60)] + [(None, "no id", "x"), (7, "the id again", "x"), (61, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string").repartition(5)
    folder = token_files.write_token_files(docs, f"{scratch_dir}/out", TOKENIZER, file_bytes=file_bytes)
    found = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda row: row.start)
    assert [row.id for row in found] == sorted((row[0] for row in rows), key=lambda i: (i is not None, i))
    expected = {}
    for id, text, _ in rows:
        expected.setdefault(id, []).append(_ids(library, text))
    assert all(np.frombuffer(row.tokens, "<u4").tolist() in expected[row.id] for row in found)
    assert [row.start for row in found] == list(accumulate([0, *(row.n_tokens for row in found[:-1])]))
    chosen = token_files.read_token_files(spark, folder, ids=[7, 61, 999]).collect()
    assert sorted(row.id for row in chosen) == [7, 7, 61]
    assert all(row in found for row in chosen)


def test_files_are_ordinary_zstandard_and_checked(spark, scratch_dir, library):
    docs = spark.createDataFrame([(1, "first text"), (2, "second text")], "doc_id long, text string")
    token_files.write_token_files(docs, f"{scratch_dir}/out", TOKENIZER)
    contents = []
    for path in glob.glob(f"{scratch_dir}/out/part-*"):
        with open(path, "rb") as file:
            contents.append(file.read())
    content = next(c for c in contents if c)
    with zstandard.ZstdDecompressor().stream_reader(content, read_across_frames=True) as stream:
        plain = stream.read()
    assert np.frombuffer(plain[24:], "<u4").tolist() == _ids(library, "first text") + _ids(library, "second text")
    sizes = token_files.seek_table(content)[:, 0]
    damaged = bytearray(content)
    damaged[int(sizes[:2].sum()) - 1] ^= 255  # the last byte of the first document
    assert [id for id, _, _ in token_files.documents_in(bytes(damaged), [2])] == [2]
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(token_files.documents_in(bytes(damaged), [1]))
    with pytest.raises(ValueError, match="no seek table"):
        token_files.seek_table(content[:-1])


def test_no_documents(spark, scratch_dir):
    none = spark.createDataFrame([], "doc_id long, text string")
    folder = token_files.write_token_files(none, f"{scratch_dir}/out", TOKENIZER)
    assert token_files.read_token_files(spark, folder).collect() == []


def test_a_large_batch_is_encoded_in_small_parts():
    class Encoder:
        sizes = []

        def encode(self, texts):
            self.sizes.append(len(texts))
            return [np.array([len(text)]) for text in texts]

    batch = pa.RecordBatch.from_pydict({"id": list(range(450)), "text": ["a b"] * 449 + [None]})
    found = pa.Table.from_batches(token_files.compressed(iter([batch]), Encoder()))
    assert found["id"].to_pylist() == list(range(450)) and found["size"].to_pylist() == [8] * 450
    assert Encoder.sizes == [100, 100, 100, 100, 50]
