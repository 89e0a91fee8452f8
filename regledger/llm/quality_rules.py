"""Quality rules whose cutoffs are backed by a guarantee.

Fixed rules remove what is plainly no text.  Further measures, each higher
for worse texts, get their cutoffs from labelled documents: for every
language and measure, an exact binomial bound limits the share of good
documents that a cutoff may reject.  The error allowed to all bounds
together is divided among them, so with the stated confidence *all* limits
hold.  Where there are too few labels for a guarantee, no cutoff is set.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regledger.session import work_dir

WHITE = "[\\x20\\x09-\\x0D]"
# Measures are compared in steps of a hundredth.
MEASURES = {
    "symbols": "n_symbols / n_words",
    "repeats": "n_repeat_words / n_words",
    "copied_lines": "n_dup_lines / n_lines",
    "capitals": "n_capitals / word_chars",
}


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts for every row of ``docs`` (doc_id, text, lang), over its whole text.

    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines and
    n_capitals; all 0 for a null text or one without words.  Three-word
    windows are compared by 64-bit hashes.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    inner = F.regexp_replace(text, f"^{WHITE}+", "")
    rows = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), text.alias("text"))
    split = F.split(inner, f"{WHITE}+")
    # White space at the end leaves one empty last piece.
    rows = rows.withColumn("words", split).withColumn("n", F.size("words") - F.when(F.element_at("words", -1) == "", 1).otherwise(0))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    rows = rows.select("doc_id", "lang", "words", "n", F.array_join("words", "").alias("joined"), lines.alias("lines"))

    # Windows sorted by hash, the place of each in the low bits: equal ones are neighbours.
    window = lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))
    rows = rows.withColumn("h", F.when(F.col("n") > 2, F.slice(F.transform("words", window), 1, F.col("n") - 2)).otherwise(F.array().cast("array<bigint>")))
    rows = rows.withColumn("bits", F.length(F.bin(F.col("n").cast("long"))))
    rows = rows.withColumn("keys", F.expr("sort_array(transform(h, (x, i) -> shiftleft(shiftright(x, bits), bits) | bigint(i)))"))
    rows = rows.withColumn("maybe", F.expr("""transform(
        filter(keys, (x, i) -> shiftright(x, bits) = shiftright(get(keys, i - 1), bits) OR shiftright(x, bits) = shiftright(get(keys, i + 1), bits)),
        x -> int(x & (shiftleft(1L, bits) - 1)))"""))
    # The few that agree in the high bits are compared by their whole hashes.
    rows = rows.withColumn("same", F.expr("if(size(maybe) > 0 AND size(h) > 0, array_sort(transform(maybe, i -> struct(get(h, i) AS x, i))), array())"))
    rows = rows.withColumn("at", F.expr("sort_array(transform(filter(same, (s, k) -> s.x = get(same, k - 1).x OR s.x = get(same, k + 1).x), s -> s.i))"))
    covered = F.expr("aggregate(transform(at, (x, k) -> least(3, coalesce(get(at, k + 1) - x, 3))), 0L, (s, x) -> s + x)")

    joined = F.length("joined")
    return rows.select(
        "doc_id",
        "lang",
        F.col("n").cast("long").alias("n_words"),
        joined.cast("long").alias("word_chars"),
        (joined - F.length(F.translate("joined", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.length(F.regexp_replace("joined", "[^\\p{Lu}]+", "")).cast("long").alias("n_capitals"),
    )


def cutoffs(measures: DataFrame, labels: DataFrame, false_rejects: float = 0.04, error: float = 0.05) -> DataFrame:
    """(lang, measure, cutoff) in hundredths: reject what is above.

    With probability 1 - ``error``, no language loses more than a share of
    ``false_rejects`` of its good documents to all measures together.  For
    each of them, cutoffs are tried from the mildest on until the bound
    fails, so trying many costs nothing; among those that hold, the one that
    rejects the most bad documents beyond good ones is taken, the mildest if
    several do.  Labels other than 0 and 1, and labels without a document,
    count for nothing.
    """
    labelled = measures.join(labels.select("doc_id", "quality").where("quality IN (0, 1)").distinct(), "doc_id")
    kinds = F.array(*[F.struct(F.lit(k).alias("measure"), F.expr(f"int(least(100, ceil(100 * coalesce({how}, 0))))").alias("level")) for k, how in MEASURES.items()])
    levels = labelled.where("n_words > 0").withColumn("lang", F.coalesce("lang", F.lit(""))).select("lang", "quality", F.explode(kinds).alias("m"))
    # At most 101 levels for each language and measure, however many documents there are.
    counts = levels.groupBy("lang", "m.measure", "m.level").agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad"))
    share, tests = false_rejects / len(MEASURES), len(MEASURES)
    return measures.sparkSession.sql(
        """
        WITH sums AS (
          SELECT lang, measure, level,
                 sum(good) OVER (worst) - good AS good_above,
                 sum(bad) OVER (worst) - bad AS bad_above,
                 sum(good) OVER (PARTITION BY lang, measure) AS n
          FROM {counts}
          WINDOW worst AS (PARTITION BY lang, measure ORDER BY level DESC)),
        limits AS (
          -- The most good ones that may be above: the largest k for which
          -- P(X <= k) is small enough, X binomial with the allowed share.
          SELECT lang, measure, aggregate(
            sequence(0, int(n * :share)),
            named_struct('most', -1, 'log_term', n * ln(1 - :share), 'total', 0D),
            (a, k) -> named_struct(
              'most', if(a.total + exp(a.log_term) <= :error / bounds, k, a.most),
              'log_term', a.log_term + ln((n - k) / (k + 1) * :share / (1 - :share)),
              'total', a.total + exp(a.log_term)),
            a -> a.most) AS most
          FROM (SELECT DISTINCT lang, measure, n, (SELECT greatest(count(DISTINCT lang), 1) * :tests FROM {counts}) AS bounds FROM sums))
        SELECT lang, measure, max_by(level, struct(bad_above - good_above, level)) AS cutoff
        FROM sums JOIN limits USING (lang, measure)
        WHERE good_above <= most AND bad_above > good_above
        GROUP BY lang, measure
        """,
        args={"share": share, "error": error, "tests": tests},
        counts=counts,
    )


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The measures of every row of ``docs`` with base_failed and kept.

    A text fails the base rules with fewer than 50 words or if more than half
    of its words are in repeated three-word windows; it is kept if it passes
    them and no cutoff of its language rejects it.  Repeated rows are judged
    each; languages compare as they are, null being one of them.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "quality-rules")
    text_measures(docs).write.parquet(f"{folder}/measures")
    measures = spark.read.parquet(f"{folder}/measures")
    limits = cutoffs(measures, labels).groupBy("lang").pivot("measure", list(MEASURES)).agg(F.first("cutoff"))
    limits.withColumnRenamed("lang", "stratum").coalesce(1).write.parquet(f"{folder}/cutoffs")
    # Read back, the table's size is known, so Spark broadcasts it only if it is small.
    limits = spark.read.parquet(f"{folder}/cutoffs")
    above = " OR ".join(f"coalesce(100 * ({how}) > {k}, false)" for k, how in MEASURES.items())
    base = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    judged = measures.join(limits, F.coalesce("lang", F.lit("")) == F.col("stratum"), "left")
    return judged.withColumn("base_failed", base).withColumn("kept", F.expr(f"NOT base_failed AND NOT ({above})")).select(*measures.columns, "base_failed", "kept")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns.

    Of rows that share a doc_id, all go if one is rejected; a row without a
    doc_id can't be told from others, so it stays.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "rejected")
    judge(docs, labels).where("NOT kept").select("doc_id").distinct().write.parquet(folder)
    # Read back, the list's size is known: while it is small, Spark sends it to the texts instead of sorting them.
    rejected = spark.read.parquet(folder)
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Judge all stored documents."""
    judged = judge(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
