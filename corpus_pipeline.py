"""From a table of documents to packed training sequences.

Each stage takes what the one before has kept and returns the columns of
documents; the last returns packed pieces with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regledger.llm import near_texts, packing, passages, personal_data, quality_rules
from regledger.llm.encoding import tokenizer_file
from regledger.session import work_dir


def _recounted(docs: DataFrame) -> DataFrame:
    """Bring n_chars, where there is one, in line with a changed text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_good(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of documents that are near-duplicates of each other, keep the one with the smallest id."""
    copies = near_texts.link_texts(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages that an earlier document has already."""
    return _recounted(passages.remove_passages(docs, added=None))


def without_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _recounted(personal_data.remove_personal(docs))


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Encode what is left and pack it into sequences."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Take the stored documents through all stages; each stage's result is written and read back."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
