"""Dump files laid out by hand, as a supplier might deliver them.  All content is made up for the test."""

import hashlib

import pytest

from regledger.schema import SNAPSHOT_COLUMNS
from regledger.sources.folder import delivered_files, load_dump_folder

COMPANY = '<Документ ИдДок="{id}" ДатаСост="1.1.2024" ДатаВклМСП="1.2.2020" ВидСубМСП="1" КатСубМСП="2" ПризНовМСП="" СведСоцПред="2" ССЧР="7">{gap}<ОргВклМСП НаимОргСокр="{name}" ИННЮЛ="0105" ОГРН="007"/>{gap}</Документ>'
PERSON = '<Документ ИдДок="{id}" ДатаСост="1.1.2024" ДатаВклМСП="1.2.2020" ВидСубМСП="2" КатСубМСП="1" ПризНовМСП="2" СведСоцПред="2"><ИПВклМСП ИННФЛ="1" ОГРНИП="2"><ФИОИП Фамилия="Ё" Имя=""/></ИПВклМСП></Документ>'
PERSON_ROW = ("1.2.2020", "2", "1", "2", "2", None, "1", "2", " Ё ")


def company_row(name):
    return "1.2.2020", "1", "2", "", "2", "7", "0105", "007", name


@pytest.fixture()
def folder(tmp_path):
    def write(name, text, encoding="utf-8"):
        (tmp_path / name).write_bytes(text.encode(encoding, "xmlcharrefreplace"))

    first = COMPANY.format(id="a", name=' ООО &quot;Ёж&quot; &amp; №1 ', gap="\n  ")
    write("one (1).xml", f'<?xml version="1.0" encoding="UTF-8"?>\n<Файл ИдФайл="f1" n="2">\t<!-- <Документ ИдДок="no"/> -->\n{first}\n{PERSON.format(id="b")}\n<Прочее/></Файл>\n<!-- end -->\n')
    second = COMPANY.format(id="c", name="日本 ж", gap="")
    write("two[x].XML", f"<?xml version='1.0' encoding='windows-1251'?><Реестр><!-- ё -->\t{second}{second}{PERSON.format(id='d')}</Реестр>", "cp1251")
    write("three", f"<root>{PERSON.format(id='e')}</root>")
    write("none.xml", '<?xml version="1.0" encoding="Windows-1251"?><Файл/>', "cp1251")
    return tmp_path


def test_every_record_is_read_exactly(spark, folder, workdir):
    got = load_dump_folder(spark, str(folder), workdir)
    assert got.columns == ["file_nm", "doc_id", *SNAPSHOT_COLUMNS]
    want = [("one (1).xml", "a", *company_row(' ООО "Ёж" & №1 ')), ("one (1).xml", "b", *PERSON_ROW), ("three", "e", *PERSON_ROW)]
    want += [("two[x].XML", "c", *company_row("日本 ж"))] * 2 + [("two[x].XML", "d", *PERSON_ROW)]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    files = {r.file_nm: r for r in spark.read.parquet(workdir).collect()}
    assert {k: (r.encoding, r.root_tag) for k, r in files.items()} == {
        "one (1).xml": ("UTF-8", "Файл"), "two[x].XML": ("windows-1251", "Реестр"), "three": ("UTF-8", "root"), "none.xml": ("Windows-1251", "Файл")}
    assert files["one (1).xml"].header == {"ИдФайл": "f1", "n": "2"}
    for name, r in files.items():
        content = (folder / name).read_bytes()
        assert (r.n_bytes, r.sha256, r.error) == (len(content), hashlib.sha256(content).hexdigest(), None)


def test_all_malformed_files_are_named(spark, folder, workdir):
    bad = {"cut.xml": "<Файл><Документ ИдДок='1'/>", "tags.xml": "<Файл><a></b></Файл>", "two-roots.xml": "<a/><b/>", "empty.xml": "", "strange.xml": "<?xml version='1.0' encoding='no-such'?><a/>"}
    for name, text in bad.items():
        (folder / name).write_text(text)
    (folder / "bytes.xml").write_bytes("<Файл a='ё'/>".encode("cp1251"))
    with pytest.raises(ValueError) as e:
        load_dump_folder(spark, str(folder), workdir)
    assert [x.split(" (")[0] for x in str(e.value).split(": ", 1)[1].split("; ")] == sorted([*bad, "bytes.xml"])
    assert delivered_files(spark, str(folder)).where("error IS NOT NULL").count() == len(bad) + 1
