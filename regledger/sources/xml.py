"""Register XML dumps: one row per record element, under a fixed all-text schema.

A dump is a folder of XML files whose root holds ``Документ`` record
elements.  The schema is declared, never inferred: inference would read
registration numbers such as ``0105`` as integers.  The reader keeps
surrounding spaces and fails on a malformed or truncated file, because a
silently empty record would make the merge close every missing entity.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regledger import schema as S


def plain_name(uri: str) -> Column:
    """The plain text of a file's name or path from a column that holds it as a URI, where a plus sign stands for itself."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _readable(raw: DataFrame, person_name_tag: str) -> DataFrame:
    """Rename the XML source's columns to the readable record names.

    The nested elements are renamed by a cast to the readable struct types:
    a struct cast maps fields by position, and the declared XML schema lists
    them in the readable types' order.
    """
    attrs = [F.col("_" + tag).alias(name) for name, tag in S.XML_RECORD_ATTRIBUTES.items()]
    company = F.col(S.XML_COMPANY_TAG).cast(T.ArrayType(S.COMPANY_TYPE))
    proprietor = F.col(S.XML_PROPRIETOR_TAG).cast(T.ArrayType(S.PROPRIETOR_TYPE))
    extra = [c for c in raw.columns if c in ("file_nm", "report_dt")]
    return raw.select(*extra, *attrs, company.alias("company"), proprietor.alias("proprietor"))


def unfinished_files(spark: SparkSession, path: str | list[str], encoding: str = "UTF-8", root_tag: str = S.XML_ROOT_TAG) -> DataFrame:
    """Files under ``path`` without a closing root tag.

    The XML reader silently drops a record cut off at the end of a file, so
    completeness is checked separately.  The files are read as pieces that
    begin after ``</``, split and read in parallel like any text, so a file
    without line breaks is never one value.  The bytes of each piece are
    compared with the root's name in the declared encoding; white space may
    follow the name, and comments or blanks the tag.
    """
    name, piece = F.lit(bytearray(root_tag.encode(encoding))), F.col("value").cast("binary")
    after = F.hex(F.substring(piece, F.length(name) + 1, F.lit(1)))
    closes = (F.substring(piece, F.lit(1), F.length(name)) == name) & after.isin("", "3E", "20", "09", "0A", "0D")
    pieces = spark.read.option("lineSep", "</").text(path).select(F.col("_metadata.file_path").alias("file_path"), closes.alias("closes"))
    return pieces.groupBy("file_path").agg(F.max("closes").alias("closed")).where("NOT closed").select("file_path")


def read_xml_records(
    spark: SparkSession,
    path: str | list[str],
    encoding: str = "UTF-8",
    person_name_tag: str = S.XML_PERSON_NAME_TAG,
    check_complete: bool = True,
    root_tag: str = S.XML_ROOT_TAG,
) -> DataFrame:
    """Read the dump files under ``path`` in one declared encoding.

    ``file_nm`` comes from a ``file_nm=`` folder level when the dumps are
    laid out that way, otherwise from the file's own name; a ``report_dt=``
    folder level is kept as the report date.  With ``check_complete`` a
    file without its closing ``root_tag`` fails the read; all such files are
    named.
    """
    if check_complete:
        bad = unfinished_files(spark, path, encoding, root_tag).collect()
        if bad:
            raise ValueError("dump files cut off before their end: " + ", ".join(r.file_path for r in bad))
    raw = (
        spark.read.schema(S.xml_record_schema(person_name_tag))
        .options(
            rowTag=S.XML_RECORD_TAG,
            mode="FAILFAST",
            ignoreSurroundingSpaces=False,
            encoding=encoding,
        )
        .xml(path)
    )
    if "file_nm" not in raw.columns:
        raw = raw.withColumn("file_nm", plain_name("_metadata.file_name"))
    return _readable(raw, person_name_tag)


def xml_record_scan(
    spark: SparkSession,
    sources: Iterable[tuple[str, str]],
    person_name_tag: str = S.XML_PERSON_NAME_TAG,
) -> DataFrame:
    """Records of every dump file, each folder read in its declared encoding.

    ``sources`` pairs a folder with the encoding its files declare.  Files
    are read in parallel (one task per file at least); duplicates and
    copies of files are kept.
    """
    parts = [read_xml_records(spark, p, enc, person_name_tag) for p, enc in sources]
    if not parts:
        raise ValueError("no dump folders given")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out

