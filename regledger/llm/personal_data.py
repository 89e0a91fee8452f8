"""Find and remove personal data, and words that give it away.

Addresses, numbers and cards are found by pattern and proved by their
digits.  A word can reveal a person as well: if most texts that hold a word
show it next to one and the same address or number, reading the word is as
good as reading the address.  How much a word tells is estimated from the
whole corpus, and words above a threshold are removed wherever they stand.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regledger.session import work_dir

# An address or number can start only where the run of its characters starts
# or where the last match ended; without that, long runs take quadratic time.
# Groups repeat possessively, which needs no stack for long matches.
PATTERNS = {
    "email": "(?:\\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)++",
    "ip": "(?:\\G|(?<![0-9]))[0-9]+(\\.[0-9]+)(\\.[0-9]+)(\\.[0-9]+)",
    "card": "[0-9]([\\x20-]?[0-9])++",
    "phone": "\\+[0-9][\\x20().0-9-]+[0-9]",
}
WORD = "\\p{L}{3,}"
NEAR = 60  # characters on each side of an entity in which a word stands next to it


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the last digit fits the others; of every second digit from the right, twice its value counts."""
    turned = F.reverse(digits)
    places = F.sequence(F.lit(1), F.length(digits))
    value = lambda i: F.substring(turned, i, F.lit(1)).cast("int") * (F.lit(2) - i % 2)
    total = F.aggregate(places, F.lit(0), lambda s, i: s + value(i) - F.when(value(i) > 9, 9).otherwise(0))
    return total % 10 == 0


VALID = {
    "email": lambda x: F.lit(True),
    "ip": lambda x: x.rlike("^(0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(\\.|$)){4}$"),
    "card": lambda x: F.length(_digits(x)).between(14, 19) & _luhn(_digits(x)),
    "phone": lambda x: F.length(_digits(x)).between(10, 15),
    "term": lambda x: F.lit(True),
}


def _cut(docs: DataFrame) -> DataFrame:
    """Add, for each kind, the matches of its pattern and the text between them (null where there can't be any)."""
    some = {"email": F.contains("text", F.lit("@")), "phone": F.contains("text", F.lit("+")), "ip": F.col("has_digit"), "card": F.col("has_digit")}
    rows = docs.withColumn("has_digit", F.col("text").rlike("[0-9]"))
    for kind, pattern in PATTERNS.items():
        rows = rows.withColumn(f"{kind}_found", F.when(some[kind], F.regexp_extract_all("text", F.lit(pattern), F.lit(0))))
        rows = rows.withColumn(f"{kind}_between", F.when(F.size(f"{kind}_found") > 0, F.split("text", pattern, -1)))
    return rows.drop("has_digit")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once for each row, however often a lambda inside uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def _running(values: Column, combine: Callable[[Column, Column], Column], block: int = 256) -> Column:
    """``combine`` over every value and those before it, starting from 0: as many results as values.

    Adding to an array copies it, so results are worked out in blocks, which
    are then brought in line with what stands before them.
    """
    zero = F.array(F.lit(0))
    grow = lambda a, x: F.array_append(a, combine(F.element_at(a, -1), x))
    starts = lambda v: F.sequence(F.lit(1), F.greatest(F.size(v), F.lit(1)), F.lit(block))
    blocks = lambda v: F.transform(starts(v), lambda i: F.aggregate(F.slice(v, i, F.lit(block)), zero, grow))
    before = lambda bs: F.aggregate(bs, zero, lambda a, x: grow(a, F.element_at(x, -1)))
    joined = lambda bs: _let(before(bs), lambda o: F.flatten(F.transform(bs, lambda x, i: F.transform(F.slice(x, 2, block), lambda y: combine(F.get(o, i), y)))))
    return _let(values, lambda v: _let(blocks(v), joined))


def _spans(kind: str, order: int) -> Column:
    """(start, order, end, kind, value) of every valid match, in code points."""
    pieces = F.slice(F.arrays_zip(F.col(f"{kind}_found").alias("value"), F.col(f"{kind}_between").alias("before")), F.lit(1), F.size(f"{kind}_found"))
    ends = _running(F.transform(pieces, lambda p: F.length(p["before"]) + F.length(p["value"])), lambda a, x: a + x)
    found = F.arrays_zip(F.col(f"{kind}_found").alias("value"), ends.alias("end"))
    span = lambda m: F.struct((m["end"] - F.length(m["value"])).alias("start"), F.lit(order).alias("order"), m["end"].alias("end"), F.lit(kind).alias("kind"), m["value"].alias("value"))
    valid = F.transform(F.filter(found, lambda m: VALID[kind](m["value"])), span)
    return F.coalesce(F.when(F.size(f"{kind}_found") > 0, valid), F.array())


def revealing_terms(docs: DataFrame, least_share: float = 0.5, least_contexts: int = 3) -> DataFrame:
    """(term) for words that give an entity away, in lower case.

    For a word t and an entity e, P(e | t) is estimated as the number of
    texts in which t stands next to e, over the number of texts with t.  t is
    revealing if that reaches ``least_share`` for some e, next to which it
    stands in at least ``least_contexts`` texts.  Copies of a text count as
    one on both sides: they neither prove nor hide anything.
    """
    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    rows = _cut(texts)
    # A word that the cut goes through is left out.
    before = lambda x: F.when(F.length(x) > NEAR, F.regexp_replace(F.right(x, F.lit(NEAR)), "^\\p{L}+", "")).otherwise(x)
    after = lambda x: F.when(F.length(x) > NEAR, F.regexp_replace(F.left(x, F.lit(NEAR)), "\\p{L}+$", "")).otherwise(x)
    near = lambda b, i: F.concat_ws(" ", before(F.get(b, i)), after(F.get(b, i + 1)))
    entity = lambda kind: lambda x, i: F.struct(F.lower(x).alias("entity"), F.lower(near(f"{kind}_between", i)).alias("near"), VALID[kind](x).alias("valid"))
    every = F.concat(*[F.coalesce(F.transform(f"{kind}_found", entity(kind)), F.array()) for kind in PATTERNS])
    seen = rows.select("text_key", F.explode(every).alias("x")).where("x.valid").select("text_key", "x.entity", "x.near")
    terms = seen.select("text_key", "entity", F.explode(F.array_distinct(F.regexp_extract_all("near", F.lit(WORD), F.lit(0)))).alias("term")).distinct()
    folder = work_dir(docs.sparkSession, "terms")
    terms.groupBy("entity", "term").agg(F.count("*").alias("n")).where(F.col("n") >= least_contexts).groupBy("term").agg(F.max("n").alias("together")).write.parquet(folder)
    # Read back, the table has a known size: Spark broadcasts it only if it is small.
    likely = docs.sparkSession.read.parquet(folder)
    if likely.isEmpty():
        return likely.select("term")
    # Only the words of copied texts need their text's key; all others are summed before they are shuffled.
    texts.groupBy("text_key").count().where("count > 1").select(F.col("text_key").alias("copied")).write.parquet(f"{folder}-copied")
    copied = docs.sparkSession.read.parquet(f"{folder}-copied")
    words = texts.join(copied, F.col("text_key") == F.col("copied"), "left")
    words = words.select("copied", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))).alias("term"))
    counts = words.groupBy("term", "copied").agg(F.count("*").alias("n")).groupBy("term").agg(F.sum(F.when(F.col("copied").isNull(), F.col("n")).otherwise(1)).alias("texts"))
    return counts.join(likely, "term").where(F.col("together") >= least_share * F.col("texts")).select("term")


def find_personal(docs: DataFrame) -> DataFrame:
    """(doc_id, text, spans, redacted) for every row of ``docs`` (doc_id, text).

    Spans are ordered by start, then kind: email, ip, card, phone, and term
    for revealing words; ends are exclusive, places count code points.  In
    ``redacted`` each is replaced by its kind in brackets; a null text has no
    spans and stays null.  Spans of different kinds may overlap.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "revealing")
    rows = docs.select("doc_id", F.col("text").cast("string").alias("given"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    revealing_terms(docs).write.parquet(folder)
    terms = spark.read.parquet(folder)
    kinds = [*PATTERNS]
    cut = _cut(rows)
    if not terms.isEmpty():
        own = rows.select("text", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))).alias("term"))
        own = own.join(terms, "term").groupBy(F.xxhash64("text").alias("text_key")).agg(F.concat_ws("|", F.collect_set("term")).alias("terms"))
        cut = cut.withColumn("text_key", F.xxhash64("text")).join(own, "text_key", "left")
        pattern = F.concat(F.lit("(?iu)(?<!\\p{L})(?:"), F.col("terms"), F.lit(")(?!\\p{L})"))
        cut = cut.withColumn("term_found", F.when(F.col("terms").isNotNull(), F.regexp_extract_all("text", pattern, F.lit(0))))
        cut = cut.withColumn("term_between", F.when(F.size("term_found") > 0, F.split("text", pattern, -1)))
        kinds.append("term")
    spans = F.array_sort(F.concat(*[_spans(kind, i) for i, kind in enumerate(kinds)]))
    found = cut.select("doc_id", "given", "text", spans.alias("spans"))
    return found.select("doc_id", F.col("given").alias("text"), "spans", F.when(F.col("given").isNotNull(), redact("text", "spans")).alias("redacted"))


def redact(text: str, spans: str) -> Column:
    """The text with every span replaced by its kind; of overlapping spans the first counts, cut where it must be."""
    reached = _running(F.col(f"{spans}.end"), F.greatest)
    done = F.concat(F.array(F.lit(0)), reached)
    between = lambda p: F.substring(F.col(text), p["done"] + 1, F.greatest(p["start"] - p["done"], F.lit(0)))
    kind = lambda p: F.when(p["end"] > p["done"], F.concat(F.lit("["), p["kind"], F.lit("]"))).otherwise("")
    places = F.slice(F.arrays_zip(*[F.col(f"{spans}.{c}").alias(c) for c in ("start", "end", "kind")], done.alias("done")), F.lit(1), F.size(spans))
    pieces = F.array_join(F.transform(places, lambda p: F.concat(between(p), kind(p))), "")
    rest = F.substring(F.col(text), F.array_max(F.col(f"{spans}.end")) + 1, F.length(text))
    return F.when(F.size(spans) == 0, F.col(text)).otherwise(F.concat(pieces, rest))


def remove_personal(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` with personal data replaced in ``text``; every row stays."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc_id")
    found = find_personal(docs.select(others, "text"))
    return found.select(*[(F.col("redacted") if c == "text" else F.col(f"doc_id.`{c}`")).alias(c) for c in docs.columns])


def personal_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data of all stored documents: numbers by kind and the places."""
    found = find_personal(spark.read.parquet(f"{tables}/documents.parquet"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
