"""Column functions on edge values, and the checks that must fail a job.

Names, numbers and file contents below are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from regledger.functions import full_name, parse_date, truncate_name
from regledger.operators import records, snapshot
from regledger.schema import RAW_SNAPSHOT_SCHEMA, RECORD_FIELDS
from regledger.sources.csv import snapshot_csv_read


def test_parse_date(spark):
    df = spark.createDataFrame(
        [("1.2.2020",), ("01.02.2020",), ("29.02.2024",), ("31.02.2020",), ("2020-01-02",), ("",), (None,)], "s string"
    )
    got = [r[0] for r in df.select(parse_date(F.nullif("s", F.lit("")))).collect()]
    assert got == [dt.date(2020, 2, 1), dt.date(2020, 2, 1), dt.date(2024, 2, 29), None, None, None, None]


def test_full_name_and_truncate(spark):
    df = spark.createDataFrame(
        [("Иванов", "Иван", None), ("Петров", "", "Петрович"), (None, None, None)], "a string, b string, c string"
    )
    got = [r[0] for r in df.select(full_name("a", "b", "c")).collect()]
    assert got == [" Иванов Иван", " Петров  Петрович", ""]
    long = "Ж" * 151
    assert spark.createDataFrame([(long,)], "s string").select(truncate_name("s")).first()[0] == "Ж" * 150


def _record(company=None, proprietor=None, adding="10.01.2020"):
    return ("f.xml", dt.date(2024, 1, 10), "d1", "10.01.2024", adding, "1", "1", "2", "2", "3", company, proprietor)


def _records_df(spark, rows):
    from pyspark.sql import types as T

    schema = T.StructType(
        [T.StructField("file_nm", T.StringType()), T.StructField("report_dt", T.DateType()), *RECORD_FIELDS]
    )
    return spark.createDataFrame(rows, schema)


def test_two_subjects_fail_the_job(spark):
    both = _records_df(spark, [_record(company=[("1", "2", "X")], proprietor=[("3", "4", None)])])
    with pytest.raises(Exception, match="more than one subject"):
        records.flatten_records(both).collect()
    twice = _records_df(spark, [_record(company=[("1", "2", "X"), ("5", "6", "Y")])])
    with pytest.raises(Exception, match="more than one subject"):
        records.flatten_records(twice).collect()


def test_missing_required_attribute_fails(spark):
    df = _records_df(spark, [_record(company=[("1", "2", "X")], adding=None)])
    with pytest.raises(Exception, match="required attribute"):
        records.required_attributes(df).collect()
    assert records.missing_required(df).count() == 1
    # present but empty passes
    ok = _records_df(spark, [_record(company=[("1", "2", "X")], adding="")])
    assert records.required_attributes(ok).count() == 1


def test_bad_value_fails_typed_load(spark):
    raw = spark.createDataFrame([("1.1.2020", "1", "1", "2", "2", "4.5", "7700", "1027700000001", "X")], RAW_SNAPSHOT_SCHEMA)
    with pytest.raises(Exception, match="cannot be typed"):
        snapshot.typed_or_fail(raw).select("client_nm").collect()
    errs = snapshot.type_errors(raw).collect()
    assert [(r.column_nm, r.value_txt) for r in errs] == [("employees_cnt", "4.5")]


def test_malformed_csv_line_fails(spark, tmp_path):
    workdir = str(tmp_path)
    with open(f"{workdir}/d.csv", "w", encoding="utf-8") as f:
        f.write("a,b,c,d,e,f,g,h,i\n1.1.2020,1,1,2,2,3,77,1027700000001,\"X, \"\"Y\"\"\"\n1.1.2020,1,1\n")
    with pytest.raises(Exception, match="(?i)malformed|parse|FAILFAST"):
        snapshot_csv_read(spark, workdir).collect()


def test_csv_round_trip_keeps_spaces_and_quotes(spark, workdir):
    from regledger.sources.csv import snapshot_csv_write

    rows = [("1.1.2020", "1", "1", "2", "2", None, "77", "1027700000001", ' Иванов "Иван", '), ("", "1", "1", "2", "2", "", "", "", "")]
    df = spark.createDataFrame(rows, RAW_SNAPSHOT_SCHEMA)
    snapshot_csv_write(df, workdir)
    back = [tuple(r) for r in snapshot_csv_read(spark, workdir).collect()]
    expected = [tuple(None if v == "" else v for v in r) for r in rows]
    assert sorted(back, key=str) == sorted(expected, key=str)


def test_truncated_xml_fails(spark, tmp_path):
    from regledger.sources.xml import read_xml_records

    workdir = str(tmp_path)
    with open(f"{workdir}/cut.xml", "w", encoding="utf-8") as f:
        f.write('<?xml version="1.0" encoding="UTF-8"?>\n<Файл><Документ ИдДок="1" ДатаВклМСП="10.01.2020">'
                '<ОргВклМСП ИННЮЛ="0105" ОГРН="1027700000001" НаимОргСокр=" ООО Ромашка"/></Документ><Документ ИдДок="2" Дата')
    with pytest.raises(Exception, match="(?i)xml|unexpected|eof|malformed"):
        read_xml_records(spark, workdir).collect()


def test_xml_keeps_text_exactly(spark, tmp_path):
    from regledger.sources.xml import read_xml_records

    workdir = str(tmp_path)
    with open(f"{workdir}/ok.xml", "w", encoding="utf-8") as f:
        f.write('<?xml version="1.0" encoding="UTF-8"?>\n<Файл><Документ ИдДок="1" ДатаВклМСП="10.01.2020" ССЧР="">'
                '<ОргВклМСП ИННЮЛ="0105" ОГРН="1027700000001" НаимОргСокр=" ООО &quot;Ромашка&quot; "/></Документ>'
                '<Другое/></Файл>')
    r = read_xml_records(spark, workdir).first()
    assert r.company[0].inn == "0105" and r.company[0].short_nm == ' ООО "Ромашка" '
    assert r.headcount == "" and r.state_dt is None and r.proprietor is None
