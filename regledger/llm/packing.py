"""Pack documents into training sequences: concatenate, then cut at fixed places.

All documents, each closed by an end id, form one long stream.  The first
pass encodes them and stores the ids with their place in their partition;
sums over the partitions then give every document its place in the stream,
and the stream is cut every ``window`` ids.  Only the very last sequence can
be short.  No row moves to another partition for this.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regledger.llm.encoding import encoded, tokenizer_encoder, tokenizer_file, with_offsets
from regledger.session import work_dir


def pack(docs: DataFrame, path: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """The pieces of all sequences, with their ids.

    doc_id; start, the document's ids before the piece; length; token_ids,
    packed; doc_tokens, all ids of the document with its end id; sequence_id;
    offset, the place in the sequence.  A piece that starts after 0 or ends
    before doc_tokens marks a document that goes on over a boundary.  Null
    and empty texts are a lone end id; repeated rows are packed each.
    """
    stored = work_dir(docs.sparkSession, "token-stream")
    rows = encoded(docs, lambda: tokenizer_encoder(path), end_id)
    rows.write.option("compression", "zstd").parquet(stored)
    placed = with_offsets(docs.sparkSession.read.parquet(stored))

    w = F.lit(window).cast("long")
    end = F.col("start") + F.col("n_tokens")

    def piece(sequence):
        first = F.greatest(sequence * w, F.col("start"))
        length = F.least((sequence + 1) * w, end) - first
        at = first - F.col("start")
        ids = F.substring(F.col("token_ids"), (at * 4 + 1).cast("int"), (length * 4).cast("int"))
        return F.struct(at.alias("start"), length.alias("length"), ids.alias("token_ids"), sequence.alias("sequence_id"), (first - sequence * w).alias("offset"))

    sequences = F.sequence(F.floor(F.col("start") / w), F.floor((end - 1) / w))
    pieces = placed.select("doc_id", F.col("n_tokens").alias("doc_tokens"), F.explode(F.transform(sequences, piece)).alias("p"))
    return pieces.select("doc_id", "p.start", "p.length", "p.token_ids", "doc_tokens", "p.sequence_id", "p.offset")


def packed_pieces(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 ids; each piece with a checksum of its ids."""
    pieces = pack(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer_file("byte_bpe_50k.json", folder))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
