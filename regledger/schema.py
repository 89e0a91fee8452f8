"""Fixed schemas and constants of the register data model.

Schemas are declared once and never inferred: the register's identifiers
carry leading zeros that inference would strip.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# End date of a version that is still open.
OPEN_DATE = _dt.date(5999, 12, 31)

# Business key of the register: the state registration number.
KEY = "ogrn_num"

# The nine snapshot fields, in file order.
SNAPSHOT_COLUMNS = [
    "msp_adding_dt",
    "msp_type_flg",
    "msp_category_flg",
    "new_msp_flg",
    "social_company_flg",
    "employees_cnt",
    "inn_num",
    "ogrn_num",
    "client_nm",
]

# Typed snapshot (CSV file and staging table).
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("msp_adding_dt", T.DateType()),
        T.StructField("msp_type_flg", T.ShortType()),
        T.StructField("msp_category_flg", T.ShortType()),
        T.StructField("new_msp_flg", T.ShortType()),
        T.StructField("social_company_flg", T.ShortType()),
        T.StructField("employees_cnt", T.IntegerType()),
        T.StructField("inn_num", T.StringType()),
        T.StructField("ogrn_num", T.StringType()),
        T.StructField("client_nm", T.StringType()),
    ]
)

# The nine fields as text, as the parser writes them and a CSV holds them.
RAW_SNAPSHOT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in SNAPSHOT_COLUMNS])

# Version history: the snapshot plus a surrogate id and a validity interval.
HISTORY_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())]
    + list(SNAPSHOT_SCHEMA.fields)
    + [
        T.StructField("effective_from_dt", T.DateType()),
        T.StructField("effective_to_dt", T.DateType()),
        T.StructField("is_active_flg", T.ShortType()),
        T.StructField("processed_dttm", T.TimestampNTZType()),
    ]
)
HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]

# Maximum lengths, in characters, of the text columns of the snapshot.
TEXT_LIMITS = {"inn_num": 12, "ogrn_num": 15, "client_nm": 150}

# Register record with readable names: one row per record element of a dump.
COMPANY_TYPE = T.StructType(
    [T.StructField("inn", T.StringType()), T.StructField("ogrn", T.StringType()), T.StructField("short_nm", T.StringType())]
)
PERSON_NAME_TYPE = T.StructType(
    [
        T.StructField("surname", T.StringType()),
        T.StructField("given_nm", T.StringType()),
        T.StructField("patronymic", T.StringType()),
    ]
)
PROPRIETOR_TYPE = T.StructType(
    [
        T.StructField("inn", T.StringType()),
        T.StructField("ogrnip", T.StringType()),
        T.StructField("person_name", T.ArrayType(PERSON_NAME_TYPE)),
    ]
)
RECORD_FIELDS = [
    T.StructField("doc_id", T.StringType()),
    T.StructField("state_dt", T.StringType()),
    T.StructField("adding_dt", T.StringType()),
    T.StructField("subject_type_cd", T.StringType()),
    T.StructField("category_cd", T.StringType()),
    T.StructField("new_flag_cd", T.StringType()),
    T.StructField("social_flag_cd", T.StringType()),
    T.StructField("headcount", T.StringType()),
    T.StructField("company", T.ArrayType(COMPANY_TYPE)),
    T.StructField("proprietor", T.ArrayType(PROPRIETOR_TYPE)),
]
RECORD_COLUMNS = [f.name for f in RECORD_FIELDS]

# XML vocabulary of the register dump format: the record tag, the root tag
# and, for each readable record column, the attribute or element it is read
# from.  Spark prefixes attributes with "_".
XML_ROOT_TAG = "Файл"
XML_RECORD_TAG = "Документ"
XML_RECORD_ATTRIBUTES = {
    "doc_id": "ИдДок",
    "state_dt": "ДатаСост",
    "adding_dt": "ДатаВклМСП",
    "subject_type_cd": "ВидСубМСП",
    "category_cd": "КатСубМСП",
    "new_flag_cd": "ПризНовМСП",
    "social_flag_cd": "СведСоцПред",
    "headcount": "ССЧР",
}
XML_COMPANY_TAG = "ОргВклМСП"
XML_COMPANY_ATTRIBUTES = {"inn": "ИННЮЛ", "ogrn": "ОГРН", "short_nm": "НаимОргСокр"}
XML_PROPRIETOR_TAG = "ИПВклМСП"
XML_PROPRIETOR_ATTRIBUTES = {"inn": "ИННФЛ", "ogrnip": "ОГРНИП"}
XML_PERSON_NAME_TAG = "ФИОИП"
XML_PERSON_NAME_ATTRIBUTES = {"surname": "Фамилия", "given_nm": "Имя", "patronymic": "Отчество"}


def xml_record_schema(person_name_tag: str = XML_PERSON_NAME_TAG) -> T.StructType:
    """All-text schema of one record element, in the XML source's naming."""

    def attrs(mapping):
        return [T.StructField("_" + tag, T.StringType()) for tag in mapping.values()]

    company = T.StructType(attrs(XML_COMPANY_ATTRIBUTES))
    name = T.StructType(attrs(XML_PERSON_NAME_ATTRIBUTES))
    proprietor = T.StructType(
        attrs(XML_PROPRIETOR_ATTRIBUTES) + [T.StructField(person_name_tag, T.ArrayType(name))]
    )
    return T.StructType(
        attrs(XML_RECORD_ATTRIBUTES)
        + [
            T.StructField(XML_COMPANY_TAG, T.ArrayType(company)),
            T.StructField(XML_PROPRIETOR_TAG, T.ArrayType(proprietor)),
        ]
    )
