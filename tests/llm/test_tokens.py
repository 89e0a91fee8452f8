"""Token ids against the tokenizer libraries, and exact round trips."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from regledger.llm import byte_bpe, packing, token_files
from regledger.llm.encoding import tokenizer_file

# Made up for the tests: odd spacing, marks, scripts, specials' spellings and long runs.
TEXTS = ["", None, "a  b", "a \n b", " x", "  y   z", "lead and trail  ", "don't stop 's  's I'LL we'll", "　a 　b   c d",
    "x\x1c \x1cb \x1cz\x85 y", "É Σας ΟΔΟΣ á ́b <|endoftext|> q<|endoftext|>", "日本 語 です", "tab\t x\t\ty \t z\n\n\nq\n r", "👩‍👩‍👧 👍🏽 k",
    "1234 56 7 8   9", "x" * 5000, "ab" * 3000 + "!?" * 999, "né, à. ü\nDer ×, ÷! ß;\n", "same", "same", "\n", " ", "word " * 4000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "other") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids string").repartition(3)


def test_rank_file_encoding_equals_the_library(docs):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    pairs = byte_bpe.loaded(path)[0]
    want = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=pairs.rank, special_tokens={})
    got = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, path), path).collect()
    assert len(got) == len(TEXTS)
    for r in got:
        text = TEXTS[r.doc_id] or ""
        assert np.frombuffer(r.token_ids, "<u4").tolist() == want.encode_ordinary(text), repr(text[:40])
        assert bytes(r.decoded) == text.encode()


def test_stepping_back_equals_plain_merging():
    pairs = byte_bpe.loaded(tokenizer_file("byte_bpe_50k.tiktoken"))[0]
    rng = np.random.default_rng(1)
    for alphabet in (b"ab", b"ertion", b"aeiouthns ", bytes(range(256))):
        for _ in range(300):
            piece = bytes(rng.choice(list(alphabet), rng.integers(1, 30)).tolist())
            assert pairs.encode_piece(piece) == pairs.merge(piece)


@pytest.mark.parametrize("window", [7, 2048])
def test_packing_covers_every_id_once(docs, window):
    path = tokenizer_file("byte_bpe_50k.json")
    tok = Tokenizer.from_file(path)
    tok.encode_special_tokens = True
    pieces = packing.pack(docs, path, window).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        assert p.length == len(p.token_ids) // 4 > 0
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for i, text in enumerate(TEXTS):
        own = sorted(by_doc[i], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.token_ids for p in own), "<u4").tolist()
        assert ids == [*tok.encode(text or "", add_special_tokens=False).ids, 1]
        assert {p.doc_tokens for p in own} == {len(ids)}
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
    for s, own in by_sequence.items():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert sum(p.length for p in own) == window or s == max(by_sequence)


def test_packed_words_round_trip():
    rng = np.random.default_rng(2)
    rows = [rng.integers(0, 2 ** rng.integers(1, 33), rng.integers(0, 700)).astype("<u4") for _ in range(200)]
    rows += [np.zeros(1000, "<u4"), np.full(129, 2**32 - 1, "<u4"), np.zeros(0, "<u4")]
    column = pa.array([r.tobytes() for r in rows], pa.binary())
    packed = token_files.pack_ids(column)
    assert token_files.unpack_ids(packed, np.array([len(r) for r in rows])).equals(column)
    assert packed.nbytes < column.nbytes
    none = pa.array([], pa.binary())
    assert len(token_files.unpack_ids(token_files.pack_ids(none), np.zeros(0, np.int64))) == 0


def test_token_files_keep_order_and_ids(spark, docs, workdir):
    path = tokenizer_file("word_bpe_49k.json")
    tok = Tokenizer.from_file(path)
    tok.encode_special_tokens = True
    token_files.write_token_files(docs, path, workdir)
    start = 0
    for r in sorted(token_files.read_token_files(spark, workdir).collect(), key=lambda r: r.doc_id):
        ids = np.array([*tok.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        assert (r.start, r.n_tokens, zlib.crc32(r.token_ids)) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_empty_table(spark, docs, workdir):
    none = docs.limit(0)
    path = tokenizer_file("byte_bpe_50k.json")
    assert packing.pack(none, path).count() == 0
    token_files.write_token_files(none, path, workdir)
    assert token_files.read_token_files(spark, workdir).count() == 0


def test_all_documents(spark, sf001):
    ids = byte_bpe.encoding_digests(spark, sf001).toPandas().set_index("doc_id").n_tokens
    pieces = packing.packed_pieces(spark, sf001).toPandas()
    assert (pieces.groupby("doc_id").length.sum() == ids + 1).all() and len(ids) == pieces.doc_id.nunique()
    files = token_files.token_file_digests(spark, sf001).toPandas().sort_values("doc_id")
    assert (files.start.to_numpy()[1:] == files.n_tokens.cumsum().to_numpy()[:-1]).all()
