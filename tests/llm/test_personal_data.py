"""Spans against a plain search with the same definitions."""

import hashlib
import re

from regledger.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, x):
    d = [int(c) for c in x if c in "0123456789"]
    luhn = sum(v if i % 2 == 0 else v * 2 - 9 * (v > 4) for i, v in enumerate(reversed(d))) % 10 == 0
    return {"email": True, "ip": all(int(p) < 256 for p in x.split(".")) if kind == "ip" else 0, "card": 14 <= len(d) <= 19 and luhn, "phone": 10 <= len(d) <= 15}[kind]


def plain(text):
    return sorted((m.start(), i, m.end(), k) for i, (k, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text or "") if valid(k, m[0]))


# All made up for the test.
TEXTS = [None, "", "a@b.cc@d.e x_y@z", "a@b.c_x@d.ee a@@b.c .a@b.c", "👍 é me+1@ex-a.example.org, 1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.0255 1.1.1.255.",
    "4111 1111 1111 1111 and 4111-1111-1111-1112 4111111111111111", "+1 (555) 010-9999 +12 34 +1 555 010 9999 1 2 3 4 5 6 7 8", "+4111111111111111 99999999999999999999999999.1.1.1",
    "x" * 20000 + "@", "1" * 20000, "a@b.c " * 300, "a@b.c " * 300, "10 20,30;4 " * 25_000, "a@b.c 1.2.3.4 " * 5000]


def test_spans_equal_a_plain_search(spark, sf001, odd):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    for df in (docs, *(spark.read.parquet(f"{x}/documents.parquet") for x in (sf001, odd))):
        want = {r.doc_id: plain(r.text) for r in df.collect()}
        got = personal_data.find_personal(df).collect()
        assert len(got) == len(want)
        for r in got:
            assert [(s.start, s.order, s.end, s.kind) for s in r.spans if s.kind != "term"] == want[r.doc_id], (r.text or "")[:80]
            assert all(r.text[s.start : s.end] == s.value for s in r.spans)
            if not r.spans:
                assert r.redacted == r.text


def test_words_that_give_an_address_away(spark):
    # A made-up nickname that stands next to one address in most texts that have it.
    texts = [f"{x} Zorblatt wrote from zor@example.org about {y}" for x, y in (("Yesterday", "rain"), ("Today", "snow"), ("Later", "wind"), ("Then", "hail"))]
    texts += ["Nobody knows who Zorblatt is", "They wrote about rain", "He wrote about snow", "She wrote from home about wind", "I wrote about hail from here", "wrote about", "about what", "from there", "far from it", "we wrote from about here"]
    texts += ["Quux is at quux@example.org"] * 5  # copies prove nothing
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    assert [r.term for r in personal_data.revealing_terms(docs).collect()] == ["zorblatt"]
    clean = personal_data.remove_personal(docs)
    assert clean.columns == docs.columns
    got = {r.doc_id: r.text for r in clean.collect()}
    assert got[0] == "Yesterday [term] wrote from [email] about rain" and got[4] == "Nobody knows who [term] is"
    assert got[14] == "Quux is at [email]" and got[5] == texts[5]


def test_copies_hide_no_word_that_gives_an_address_away(spark):
    # Made-up names: one in a text with many copies, one in a signature that is the same in every text.
    texts = [f"{x} Zorblatt wrote from zor@example.org about {x}" for x in ("rain", "snow", "wind", "hail")] + ["rain Zorblatt wrote from zor@example.org about rain"] * 9
    sign = "With the very best regards from all of us at the old mill, yours truly, Quuxley, quux@example.org, at the office by the river on every day of the week but Sunday"
    texts += [f"{x} {sign} {x}" for x in ("one", "two", "three", "four")] + [f"{x} wrote from about" for x in "abcdefghi"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {"zorblatt", "quuxley"} <= {r.term for r in personal_data.revealing_terms(docs).collect()}


def test_digests(spark, sf001):
    text = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for r in personal_data.personal_spans(spark, sf001).collect():
        spans = plain(text[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, _, b, k in spans).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[3] == k for s in spans) for k in PLAIN]
    none = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    assert personal_data.remove_personal(none).count() == 0
