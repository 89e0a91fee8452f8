"""A folder of dump files just as delivered: any mix of encodings and root elements.

Every file states its encoding in its first line, so files are looked at
before they are read: one pass over the bytes notes each file's encoding,
root element, size and checksum, and finds those that are no well-formed
XML.  The records are then read with one scan for each encoding found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regledger import schema as S
from regledger.operators.records import flatten_records
from regledger.session import work_dir
from regledger.sources.xml import plain_name, read_xml_records

_FOUND = "encoding string, root_tag string, header map<string,string>, error string"


def _look(content: bytes) -> dict:
    """Encoding, root element and its attributes of an XML file, and what is wrong with it, if anything."""
    found = {"encoding": None, "root_tag": None, "header": [], "error": None}
    parser = expat.ParserCreate()

    def declaration(version, encoding, standalone):
        found["encoding"] = encoding

    def root(tag, attributes):
        found.update(root_tag=tag, header=list(attributes.items()))
        parser.StartElementHandler = None

    parser.XmlDeclHandler, parser.StartElementHandler = declaration, root
    try:
        parser.Parse(content, True)
    except (expat.ExpatError, LookupError, ValueError) as e:  # the latter two for an encoding that nobody knows
        found["error"] = str(e)
    if found["encoding"] is None:
        found["encoding"] = "UTF-16" if content[:2] in (b"\xff\xfe", b"\xfe\xff") else "UTF-8"
    return found


def delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """One row for each file in a folder: file_path, file_nm, n_bytes, sha256, encoding, root_tag, header and error.

    ``header`` holds the root element's attributes; ``error`` is NULL for a
    well-formed file.  A task holds a whole file at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"encoding": pa.string(), "root_tag": pa.string(), "header": pa.map_(pa.string(), pa.string()), "error": pa.string()}
        for batch in batches:
            looks = [_look(x.as_py()) for x in batch.column("content")]
            columns = {c: batch.column(c) for c in ("uri", "sha256", "n_bytes")}
            yield pa.RecordBatch.from_pydict(columns | {k: pa.array([x[k] for x in looks], t) for k, t in kinds.items()})

    files = spark.read.format("binaryFile").load(path)
    content = files.select(F.col("_metadata.file_path").alias("uri"), F.sha2("content", 256).alias("sha256"), F.col("length").alias("n_bytes"), "content")
    found = content.mapInArrow(run, f"uri string, sha256 string, n_bytes long, {_FOUND}")
    # Spark's readers pass over files without content, so these are taken from its list of files.
    # Some of these lists write file:///, some file:/.
    key = F.regexp_replace("uri", "^(\\w+):/+", "$1:/")
    listed = spark.createDataFrame([(f,) for f in files.inputFiles()], "uri string").withColumn("_key", key)
    listed = listed.join(found.withColumn("_key", key).drop("uri"), "_key", "left")
    return listed.select(
        plain_name("uri").alias("file_path"),
        F.element_at(F.split(plain_name("uri"), "/"), -1).alias("file_nm"),
        F.coalesce("n_bytes", F.lit(0)).alias("n_bytes"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("sha256"),
        "encoding",
        "root_tag",
        "header",
        F.when(F.col("n_bytes").isNull(), "no content").otherwise(F.col("error")).alias("error"),
    )


def _literal(path: str) -> str:
    """A path in which no character stands for others."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def load_dump_folder(spark: SparkSession, path: str, listing: str | None = None, person_name_tag: str = S.XML_PERSON_NAME_TAG) -> DataFrame:
    """The snapshot rows of all files in one folder: file_nm, doc_id and the nine text fields.

    Repeated records and copied files are kept.  What was found about each
    file is written to ``listing``, a new folder, by default one in the work
    folder.  If any file is not well formed the load fails and names them all.
    """
    listing = listing or work_dir(spark, "delivered-files")
    delivered_files(spark, path).write.parquet(listing)
    files = spark.read.parquet(listing)
    broken = files.where("error IS NOT NULL").select("file_nm", "error").orderBy("file_nm").collect()
    if broken:
        raise ValueError("dump files that are not well formed: " + "; ".join(f"{r.file_nm} ({r.error})" for r in broken))
    parts = [
        read_xml_records(spark, [_literal(p) for p in r.paths], r.encoding, person_name_tag, check_complete=False)
        for r in files.groupBy(F.upper("encoding").alias("encoding")).agg(F.collect_list("file_path").alias("paths")).collect()
    ]
    if not parts:
        raise ValueError(f"no dump files in {path}")
    records = parts[0]
    for p in parts[1:]:
        records = records.unionByName(p)
    return flatten_records(records, keep=["file_nm", "doc_id"])
