"""Token ids of whole texts, computed once per distinct stretch of text.

Byte-level tokenizers split a text before they merge.  A space followed by a
visible character always starts a new piece, and so does a mark or line
break that follows a letter.  A text can therefore be cut there, each
distinct stretch encoded once, and the ids put together again: the result
equals encoding the text whole, at a fraction of the work.

Ids travel as binary values of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regledger.llm.arrays import parts, text_bytes

# What each byte can be part of.  A stretch may begin at a space only if what
# follows can't be white space: controls and the first bytes of the wider
# Unicode spaces are left alone.
_VISIBLE, _LETTER, _ACCENTED, _MARK, _SPACE, _C3, _BREAK, _PLAIN = (1 << i for i in range(8))
_KIND = np.zeros(256, dtype=np.uint8)
for _flag, _bytes in (
    (_VISIBLE, set(range(0x21, 0x100)) - {0x7F, 0xC2, 0xE1, 0xE2, 0xE3}),
    (_LETTER, {*range(65, 91), *range(97, 123)}),
    (_ACCENTED, set(range(0x80, 0xC0)) - {0x97, 0xB7}),  # after 0xC3, a Latin letter
    (_MARK, {0x0A, *range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)}),
    (_SPACE, {0x20}),
    (_C3, {0xC3}),
    (_BREAK, {0x0A}),
    (_PLAIN, set(range(0x21, 0x7F))),
):
    _KIND[list(_bytes)] |= _flag

Encode = Callable[[list[str]], list[bytes]]

# Latin words after a space.  None holds the mark, and the mark between two of
# them is a piece and an id of its own, so their ids can be told apart.
WORD = re.compile(" [A-Za-zÀ-ÖØ-öø-ÿ]+")
MARK = "\0"


class TextEncoder:
    """Encodes text columns through ``encode``, which maps texts to packed ids.

    Up to ``remembered`` short stretches are kept with their ids between
    calls, as Arrow arrays, so memory stays bounded however many distinct
    words there are.
    """

    def __init__(self, encode: Encode, remembered: int = 1_000_000):
        self.encode, self.remembered = encode, remembered
        self.known, self.ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def __call__(self, column: pa.Array) -> pa.Array:
        """The packed ids of every row; a null counts as an empty text, which has no ids."""
        offsets, raw = text_bytes(column)
        if not len(raw):
            return pa.array([b""] * len(column), pa.binary())
        at = cuts(offsets, raw)
        where = pa.py_buffer(at.astype(np.int32))
        stretches = pa.Array.from_buffers(pa.string(), len(at) - 1, [None, where, pa.py_buffer(raw)]).dictionary_encode()
        place = pc.index_in(stretches.dictionary, value_set=self.known)
        new = stretches.dictionary.filter(place.is_null())
        fresh = pa.array(self.encode(new.to_pylist()), pa.binary())
        n = np.array(place.fill_null(-1))
        n[n < 0] = len(self.known) + np.arange(len(new))
        every = pa.concat_arrays([self.ids, fresh])
        _, ends, data = every.take(pa.array(n[stretches.indices])).buffers()
        if len(self.known) < self.remembered:
            short = pc.less_equal(pc.binary_length(new), 64)
            self.known = pa.concat_arrays([self.known, new.filter(short)])
            self.ids = pa.concat_arrays([self.ids, fresh.filter(short)])
        rows = np.frombuffer(ends, np.int32)[np.searchsorted(at, offsets)]
        return pa.Array.from_buffers(pa.binary(), len(column), [None, pa.py_buffer(rows), data])


def cuts(offsets: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Where stretches begin, and the end: places at which every split pattern starts a new piece."""
    kind = _KIND[raw]
    here, after = kind[:-1], kind[1:]
    cut = np.zeros(len(raw) + 1, dtype=bool)
    cut[:-2] = (here & _SPACE != 0) & (after & _VISIBLE != 0)
    letter = kind & _LETTER != 0
    letter[1:] |= (here & _C3 != 0) & (after & _ACCENTED != 0)
    cut[1:-1] |= letter[:-1] & (after & _MARK != 0)
    # A single line break between a visible character and a letter stands alone.
    cut[2:-1] |= (kind[1:-1] & _BREAK != 0) & (kind[:-2] & _PLAIN != 0) & (kind[2:] & _LETTER != 0)
    cut[offsets] = True
    return np.flatnonzero(cut)


_TOKENIZERS: dict[str, TextEncoder] = {}


def tokenizer_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, one for each Python process.

    Special tokens are never added, and their spellings inside a text are
    ordinary text.
    """
    if path not in _TOKENIZERS:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True

        def ids(texts: list[str]) -> Iterator[bytes]:
            # The library's results are large, so only some are held at once.
            for i in range(0, len(texts), 10_000):
                for x in tokenizer.encode_batch_fast(texts[i : i + 10_000], add_special_tokens=False):
                    yield array("I", x.ids).tobytes()

        (mark,) = np.frombuffer(next(ids([MARK])), "<u4")

        def encode(texts: list[str]) -> list[bytes]:
            """Words go in many to a text, as the library spends about as long on each text as on a word."""
            words, others = [], []
            for i, text in enumerate(texts):
                (words if WORD.fullmatch(text) else others).append(i)
            out = [b""] * len(texts)
            found = b"".join(ids([MARK.join([*(texts[i] for i in words[j : j + 50]), ""]) for j in range(0, len(words), 50)]))
            start = 0
            for i, end in zip(words, (4 * np.flatnonzero(np.frombuffer(found, "<u4") == mark)).tolist(), strict=True):
                out[i], start = found[start:end], end + 4
            for i, single in zip(others, ids([texts[i] for i in others])):
                out[i] = single
            return out

        _TOKENIZERS[path] = TextEncoder(encode)
    return _TOKENIZERS[path]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoded(docs: DataFrame, encoder: Callable[[], TextEncoder], end_id: int | None = None, code: Callable[[pa.Array], pa.Array] | None = None) -> DataFrame:
    """The packed ids of every row of ``docs``: doc_id, token_ids, n_tokens, part, before.

    ``before`` counts the ids of the rows above it in the same partition,
    ``part``.  ``end_id`` is appended to each document.  ``code`` turns the
    packed ids into another binary form before they leave the task.  Only
    the columns doc_id and text are read, so other columns never matter.  A
    null or empty text has no ids but the end id.
    """
    end = b"" if end_id is None else int(end_id).to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, before = encoder(), TaskContext.get().partitionId(), 0
        for whole in batches:
            for batch in parts(whole, "text", 16 << 20):
                ids = encode(batch.column("text"))
                if end:
                    ids = _with_end(ids, end)
                at = text_bytes(ids)[0] // 4
                columns = [batch.column("doc_id"), code(ids) if code else ids, pa.array(np.diff(at)), pa.repeat(pa.scalar(part, pa.int32()), len(ids)), pa.array(before + at[:-1])]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "token_ids", "n_tokens", "part", "before"])
                before += int(at[-1])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, token_ids binary, n_tokens long, part int, before long")


def with_offsets(rows: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids before each row over all partitions of a stored table.

    First every partition's ids are summed, then the sums are added up in
    partition order: a table of one row per partition, so it is broadcast.
    """
    ids = rows.groupBy("part").agg(F.sum("n_tokens").alias("ids"))
    above = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = ids.select("part", F.coalesce(F.sum("ids").over(above), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(bases), "part").withColumn("start", F.col("base") + F.col("before")).drop("base")


def _with_end(ids: pa.Array, end: bytes) -> pa.Array:
    offsets, raw = text_bytes(ids)
    flat = np.insert(raw.view("<u4"), offsets[1:] // 4, int.from_bytes(end, "little"))
    ends = (offsets + 4 * np.arange(len(offsets))).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), pa.py_buffer(flat)])
