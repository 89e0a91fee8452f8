"""Operators over register records: one row per record element of a dump.

Records use readable column names (see :data:`regledger.schema.RECORD_FIELDS`):
a company element and a sole proprietor element are arrays of structs, NULL
when absent.  All work is narrow (no shuffle): a record maps to one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regledger.functions.names import full_name, truncate_name

REQUIRED_ATTRIBUTES = ["adding_dt", "subject_type_cd", "category_cd", "new_flag_cd", "social_flag_cd"]

# record attribute -> snapshot field
ATTRIBUTE_FIELDS = {
    "adding_dt": "msp_adding_dt",
    "subject_type_cd": "msp_type_flg",
    "category_cd": "msp_category_flg",
    "new_flag_cd": "new_msp_flg",
    "social_flag_cd": "social_company_flg",
    "headcount": "employees_cnt",
}


def has_company() -> Column:
    return F.coalesce(F.array_size("company") > 0, F.lit(False))


def has_proprietor() -> Column:
    return F.coalesce(F.array_size("proprietor") > 0, F.lit(False))


def subject_count() -> Column:
    """Number of subject elements of a record (entries of both arrays).

    array_size gives NULL for an absent element in every session; size gives
    -1 when ANSI mode is off.
    """
    return F.coalesce(F.array_size("company"), F.lit(0)) + F.coalesce(F.array_size("proprietor"), F.lit(0))


def _ensure(df: DataFrame, ok: Column, message: str) -> DataFrame:
    """Fail the job on the first row where ``ok`` is false.

    The guard sits in a filter, so column pruning cannot drop it.
    """
    return df.where(F.assert_true(ok, F.lit(message)).isNull())


def record_attributes(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Entry date, four codes and optional headcount, copied as text."""
    keep = keep if keep is not None else ["file_nm", "doc_id"]
    return records.select(*keep, *[F.col(a).alias(f) for a, f in ATTRIBUTE_FIELDS.items()])


def missing_required(records: DataFrame) -> DataFrame:
    """Records lacking any required attribute ('' counts as present)."""
    absent = F.lit(False)
    for a in REQUIRED_ATTRIBUTES:
        absent = absent | F.col(a).isNull()
    return records.where(absent)


def required_attributes(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Records with their five required attributes; the job fails if one is absent."""
    keep = keep if keep is not None else ["file_nm", "doc_id"]
    present = F.lit(True)
    for a in REQUIRED_ATTRIBUTES:
        present = present & F.col(a).isNotNull()
    checked = _ensure(records, present, "register record lacks a required attribute")
    return checked.select(*keep, *REQUIRED_ATTRIBUTES)


def company_columns() -> list[Column]:
    first = F.get(F.col("company"), 0)
    return [
        first.getField("inn").alias("inn_num"),
        first.getField("ogrn").alias("ogrn_num"),
        truncate_name(first.getField("short_nm")).alias("client_nm"),
    ]


def proprietor_columns() -> list[Column]:
    first = F.get(F.col("proprietor"), 0)
    name = F.get(first.getField("person_name"), 0)
    built = F.coalesce(
        full_name(name.getField("surname"), name.getField("given_nm"), name.getField("patronymic")),
        F.lit(""),
    )
    # an absent name element gives '' as well
    built = F.when(name.isNull(), F.lit("")).otherwise(built)
    return [
        first.getField("inn").alias("inn_num"),
        first.getField("ogrnip").alias("ogrn_num"),
        truncate_name(built).alias("client_nm"),
    ]


def company_fields(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Tax number, registration number and 150-character name of company records."""
    keep = keep if keep is not None else ["file_nm", "doc_id"]
    return records.where(has_company()).select(*keep, *company_columns())


def proprietor_fields(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The two numbers and the built personal name of sole proprietor records."""
    keep = keep if keep is not None else ["file_nm", "doc_id"]
    return records.where(has_proprietor()).select(*keep, *proprietor_columns())


def flatten_records(records: DataFrame, keep: list[str] | None = None, check_required: bool = False) -> DataFrame:
    """Unify company and proprietor records into the nine-field text snapshot.

    The element present decides the branch, not the kind code.  A record
    without a subject gets NULL numbers and name; a record with more than one
    subject element fails the job.  With ``check_required`` a record lacking
    one of the five required attributes fails it too.
    """
    keep = keep if keep is not None else ["file_nm", "report_dt", "doc_id"]
    checked = _ensure(records, subject_count() <= 1, "register record holds more than one subject element")
    if check_required:
        present = F.lit(True)
        for a in REQUIRED_ATTRIBUTES:
            present = present & F.col(a).isNotNull()
        checked = _ensure(checked, present, "register record lacks a required attribute")
    comp = dict(zip(["inn_num", "ogrn_num", "client_nm"], company_columns()))
    prop = dict(zip(["inn_num", "ogrn_num", "client_nm"], proprietor_columns()))
    subject = [
        F.when(has_company(), comp[c]).when(has_proprietor(), prop[c]).alias(c)
        for c in ["inn_num", "ogrn_num", "client_nm"]
    ]
    return checked.select(*keep, *[F.col(a).alias(f) for a, f in ATTRIBUTE_FIELDS.items()], *subject)


def full_names(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Built personal name of records whose proprietor has a name element."""
    keep = keep if keep is not None else ["file_nm", "doc_id"]
    name = F.get(F.get(F.col("proprietor"), 0).getField("person_name"), 0)
    with_name = records.where(name.isNotNull())
    return with_name.select(
        *keep,
        full_name(name.getField("surname"), name.getField("given_nm"), name.getField("patronymic")).alias("full_nm"),
    )


def truncated_names(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Company short names cut to 150 characters."""
    keep = keep if keep is not None else ["file_nm", "doc_id"]
    first = F.get(F.col("company"), 0)
    return records.where(has_company()).select(*keep, truncate_name(first.getField("short_nm")).alias("client_nm"))


def subject_kind_mismatch(records: DataFrame) -> DataFrame:
    """Records whose kind code disagrees with the single subject element present.

    Code '1' means a company and '2' a sole proprietor.
    """
    only_company = has_company() & ~has_proprietor()
    only_proprietor = has_proprietor() & ~has_company()
    element = F.when(only_company & (F.col("subject_type_cd") == "2"), F.lit("company")).when(
        only_proprietor & (F.col("subject_type_cd") == "1"), F.lit("proprietor")
    )
    return records.select("file_nm", "doc_id", "subject_type_cd", element.alias("element")).where(
        F.col("element").isNotNull()
    )


def null_key_records(flat: DataFrame) -> DataFrame:
    """Flattened records without a registration number (the merge drops them)."""
    return flat.where(F.col("ogrn_num").isNull()).select("file_nm", "report_dt", "doc_id")


def union_files(records: DataFrame) -> DataFrame:
    """The records of all files of a dump, duplicates and file copies kept."""
    return records.select("file_nm", "doc_id")


def latest_deliveries(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(current, replaced): each dump put together from all its deliveries.

    A document delivered again in another file of the same report date
    replaces its earlier version; the file received last counts and, of
    several, the one with the greatest name.  ``current`` has every different
    text row of the documents once, ``replaced`` all rows of earlier versions.
    """
    document = ["report_dt", "doc_id"]
    arrived = records.groupBy(*document, "file_nm").agg(F.max("received_ts").alias("at"))
    last = arrived.groupBy(document).agg(F.max(F.struct("at", "file_nm"))["file_nm"].alias("_last"))
    rows = flatten_records(records, keep=[*document, "file_nm"]).join(last, document)
    used = F.col("file_nm") == F.col("_last")
    return rows.where(used).drop("_last").distinct(), rows.where(~used).drop("_last")
