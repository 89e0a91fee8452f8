"""Byte-level BPE from a rank file: exact encoding in linear time, and decoding.

The bytes of a piece are read as Latin-1 text, in which an Aho-Corasick
automaton finds the longest token at every position.  Encoding takes the
longest token, then the next, and steps back to a shorter one wherever two
neighbours could not stand side by side after merging.  Whether they can is
worked out once for each pair and remembered.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regledger.llm.arrays import parts, text_bytes
from regledger.llm.encoding import TextEncoder, encoded, tokenizer_file

# The split pattern published with the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class BytePairs:
    """The merges of one rank file."""

    def __init__(self, path: str, pattern: str = PATTERN, remembered: int = 1_000_000):
        with open(path, "rb") as f:
            ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, f))
        self.rank = {token: rank for rank, token in ranked}
        self.token = dict(ranked)
        self.split = regex.compile(pattern)
        self.remembered, self.fits = remembered, {}
        self.matches = ahocorasick.Automaton()
        for rank, token in ranked:
            self.matches.add_word(token.decode("latin-1"), (rank, len(token)))
        self.matches.make_automaton()

    def merge(self, piece: bytes) -> list[int]:
        """Merge the lowest-ranked neighbours until none are left: the definition of the encoding."""
        kept = [piece[i : i + 1] for i in range(len(piece))]
        while len(kept) > 1:
            ranks = [self.rank.get(a + b, 1 << 40) for a, b in zip(kept, kept[1:])]
            best = min(ranks)
            if best == 1 << 40:
                break
            i = ranks.index(best)
            kept[i : i + 2] = [kept[i] + kept[i + 1]]
        return [self.rank[x] for x in kept]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens gives the two back; -1 on the left: nothing."""
        key = (left << 32) + right
        known = self.fits.get(key)
        if known is None:
            pair = [right] if left < 0 else [left, right]
            known = self.merge(b"".join(map(self.token.__getitem__, pair))) == pair
            if len(self.fits) >= self.remembered:
                self.fits.clear()
            self.fits[key] = known
        return known

    def shorter(self, token: int) -> int | None:
        """The longest token that is a proper beginning of this one."""
        text = self.token[token]
        return next((self.rank[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.rank), None)

    def encode_piece(self, piece: bytes) -> list[int]:
        whole = self.rank.get(piece)
        if whole is not None:
            return [whole]
        longest = [0] * len(piece)
        for end, (rank, size) in self.matches.iter(piece.decode("latin-1")):
            longest[end + 1 - size] = rank  # later ends are longer tokens
        ids, at, dead = [], 0, set()
        token = longest[0]
        while True:
            end = at + len(self.token[token])
            if end not in dead and self.compatible(ids[-1] if ids else -1, token):
                ids.append(token)
                at = end
                if at == len(piece):
                    return ids
                token = longest[at]
                continue
            less = self.shorter(token)
            while less is None:  # nothing goes on from here: take the last token back
                dead.add(at)
                token = ids.pop()
                at -= len(self.token[token])
                less = self.shorter(token)
            token = less

    def encode(self, texts: list[str]) -> list[bytes]:
        out = []
        for text in texts:
            ids = array("I")
            for piece in self.split.findall(text):
                ids.extend(self.encode_piece(piece.encode()))
            out.append(ids.tobytes())
        return out

    def decode(self, column: pa.Array) -> pa.Array:
        """The bytes of every row of packed ids; a null counts as no ids."""
        offsets, raw = text_bytes(column)
        size = np.zeros(max(self.token) + 1, np.int64)
        size[list(self.token)] = [len(x) for x in self.token.values()]
        first = np.cumsum(size) - size
        flat = np.frombuffer(b"".join(self.token[i] for i in sorted(self.token)), np.uint8)
        ids = raw.view("<u4").astype(np.int64)
        at = np.concatenate([[0], np.cumsum(size[ids])])
        out = flat[np.arange(at[-1]) + np.repeat(first[ids] - at[:-1], size[ids])]
        return pa.Array.from_buffers(pa.binary(), len(column), [None, pa.py_buffer(at[offsets // 4].astype(np.int32)), pa.py_buffer(out)])


_LOADED: dict[str, tuple[BytePairs, TextEncoder]] = {}


def loaded(path: str) -> tuple[BytePairs, TextEncoder]:
    """The merges of a rank file and an encoder for whole texts, one for each Python process."""
    if path not in _LOADED:
        pairs = BytePairs(path)
        _LOADED[path] = pairs, TextEncoder(pairs.encode)
    return _LOADED[path]


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """Encode every text: doc_id and token_ids (packed, see ``encoding``), a row for each row.

    A null or empty text has no ids.  Repeated rows are encoded each.
    """
    return encoded(docs, lambda: loaded(path)[1]).select("doc_id", "token_ids")


def decode_documents(ids: DataFrame, path: str) -> DataFrame:
    """Add ``decoded``, the bytes that token_ids stand for; null or no ids give no bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = loaded(path)[0]
        for whole in batches:
            for batch in parts(whole, "token_ids"):
                yield pa.RecordBatch.from_arrays([*batch.columns, pairs.decode(batch.column("token_ids"))], ["doc_id", "token_ids", "decoded"])

    kind = ids.schema["doc_id"].dataType.simpleString()
    return ids.select("doc_id", "token_ids").mapInArrow(run, f"doc_id {kind}, token_ids binary, decoded binary")


def encoding_digests(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Encode and decode all documents; digests of the ids and of the bytes they give back."""
    path = tokenizer_file("byte_bpe_50k.tiktoken", folder)
    both = decode_documents(encode_documents(spark.read.parquet(f"{tables}/documents.parquet"), path), path)
    return both.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
