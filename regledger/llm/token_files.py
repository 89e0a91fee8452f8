"""Compact token files: Simple-8b words with an index of blocks.

A file row holds one document.  Its ``packed`` value starts with the number
of blocks and, for each block of 128 ids, the number of 64-bit words before
it; the words follow.  The low four bits of a word select how many ids it
holds and how wide they are.  Selector 0 is the escape: a single id of any
width.  Thanks to the index, all blocks of a column are read at once.

Rows are stored as Parquet, so that Spark commits whole files and any
storage that Spark can write will do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regledger.llm.arrays import parts, text_bytes
from regledger.llm.encoding import encoded, tokenizer_encoder, tokenizer_file, with_offsets
from regledger.session import work_dir

BLOCK = 128
# Ids in a word by selector; each takes 60 // count bits.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2])


def _binary(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def pack_ids(column: pa.Array) -> pa.Array:
    """Code every row of little-endian 32-bit ids; a null counts as no ids."""
    offsets, raw = text_bytes(column)
    n, ids = np.diff(offsets) // 4, raw.view("<u4")
    blocks = -(-n // BLOCK)
    first_block = np.concatenate([[0], np.cumsum(blocks)])
    total = int(first_block[-1])
    row = np.repeat(np.arange(len(n)), blocks)
    inside = np.arange(total) - first_block[row]
    size = np.minimum(BLOCK, n[row] - inside * BLOCK)
    # One line for each block, filled up with zeros that cost nothing and are cut off when read.
    line = BLOCK + 60
    at = np.arange(len(ids)) + np.repeat(np.arange(total) * line - (np.cumsum(size) - size), size)
    table, bits = np.zeros(total * line, np.uint32), np.zeros(total * line, np.uint8)
    table[at] = ids
    bits[at] = np.frexp(ids.astype(np.float64))[1]
    bits = bits.reshape(total, line)
    choice = np.zeros((total, BLOCK), np.uint8)
    widest = bits[:, :BLOCK].copy()
    for count in range(1, 61):
        widest = np.maximum(widest, bits[:, count - 1 : count - 1 + BLOCK])
        if count > 1 and count in COUNTS:
            choice[widest <= 60 // count] = int(np.flatnonzero(COUNTS == count)[0])
    # All blocks take their next word together.
    starts, place, live = np.zeros((total, BLOCK), bool), np.zeros(total, np.int64), np.arange(total)
    while len(live):
        starts[live, place[live]] = True
        place[live] += COUNTS[choice[live, place[live]]]
        live = live[place[live] < size[live]]
    block, start = np.nonzero(starts)
    selector = choice[starts]
    words = np.empty(len(selector), np.uint64)
    for code, count in enumerate(COUNTS):
        mine = np.flatnonzero(selector == code)
        first, out = block[mine] * line + start[mine], np.full(len(mine), code, np.uint64)
        for j in range(count):
            out |= table[first + j].astype(np.uint64) << np.uint64(4 + j * (60 // count))
        words[mine] = out
    per_block = np.bincount(block, minlength=total)
    before = np.concatenate([[0], np.cumsum(per_block)])
    # Head (block count and index, 4 bytes each, evened to 8) and words of each row.
    head = (blocks + 2) // 2
    ends = np.concatenate([[0], np.cumsum(head + before[first_block[1:]] - before[first_block[:-1]])])
    out = np.zeros(int(ends[-1]), np.uint64)
    small = out.view("<u4")
    small[ends[:-1] * 2] = blocks
    small[ends[row] * 2 + 1 + inside] = before[:-1] - before[first_block[row]]
    out[np.arange(len(words)) + np.repeat((ends[:-1] + head - before[first_block[:-1]])[row], per_block)] = words
    return _binary(ends * 8, out)


def unpack_ids(column: pa.Array, n: np.ndarray) -> pa.Array:
    """The ids of every row that ``pack_ids`` coded; ``n`` has their numbers."""
    offsets, raw = text_bytes(column)
    start, words, small = offsets // 8, raw.view("<u8"), raw.view("<u4")
    blocks = small[start[:-1] * 2].astype(np.int64)
    first_block = np.concatenate([[0], np.cumsum(blocks)])
    row = np.repeat(np.arange(len(n)), blocks)
    inside = np.arange(len(row)) - first_block[row]
    head = (blocks + 2) // 2
    begin = (start[:-1] + head)[row] + small[start[row] * 2 + 1 + inside]
    end = np.append(begin[1:], start[-1])
    last = np.flatnonzero(inside == blocks[row] - 1)
    end[last] = start[1:][row[last]]
    per_block = end - begin
    block = np.repeat(np.arange(len(row)), per_block)
    word = words[np.arange(len(block)) + np.repeat(begin - (np.cumsum(per_block) - per_block), per_block)]
    selector = (word & np.uint64(15)).astype(np.int64)
    count = COUNTS[selector]
    above = np.cumsum(count) - count
    place = above - np.repeat(above[np.cumsum(per_block) - per_block], per_block)
    size = np.minimum(BLOCK, n[row] - inside * BLOCK)
    to = np.cumsum(size) - size
    out = np.zeros(int(size.sum()), "<u4")
    to, room = to[block] + place, size[block] - place
    for code, c in enumerate(COUNTS):
        mine = np.flatnonzero(selector == code)
        at, left, value = to[mine], room[mine], word[mine] >> np.uint64(4)
        mask = np.uint64((1 << (60 // c)) - 1)
        for j in range(c):
            use = left > j
            out[at[use] + j] = (value[use] >> np.uint64(j * (60 // c))) & mask
    return _binary(np.concatenate([[0], np.cumsum(n)]) * 4, out)


def write_token_files(docs: DataFrame, path: str, folder: str, end_id: int = 1) -> None:
    """Encode all texts and write their ids to ``folder`` in ascending order of doc_id.

    Null and empty texts are a lone end id.  Rows that share a doc_id are
    written each, in an order that depends on their texts alone; a null
    doc_id comes first.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))

    def code(ids: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([ids], ["ids"])
        return pa.concat_arrays([pack_ids(x.column("ids")) for x in parts(batch, "ids", 1 << 20)])

    files = encoded(ordered, lambda: tokenizer_encoder(path), end_id, code).withColumnRenamed("token_ids", "packed")
    files.write.option("compression", "zstd").parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files: doc_id, start (ids of all documents before it), n_tokens, token_ids (packed 32-bit)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in parts(whole, "packed", 2 << 20):
                ids = unpack_ids(batch.column("packed"), batch.column("n_tokens").to_numpy())
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], ids], ["doc_id", "start", "n_tokens", "token_ids"])

    rows = with_offsets(spark.read.parquet(folder)).select("doc_id", "start", "n_tokens", "packed")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, start long, n_tokens long, token_ids binary")


def token_file_digests(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Write all documents as token files, read these back and sum up what they hold."""
    files = work_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer_file("word_bpe_49k.json", folder), files)
    return read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
