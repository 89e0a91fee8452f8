"""Mix sources in given proportions, better documents first.

Every source gets a budget of words.  A budget larger than its source takes
all of it, up to a limit of repeats; what then remains is filled by a
weighted draw without replacement.  For that each document gets a random
exponential time, divided by the weight of its quality, and documents are
taken in order of time until the budget is used up.

A source is never sorted as a whole.  Times fall into narrow bands; sums over
the bands show in which band a budget ends, and only that band is sorted.
Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regledger.session import work_dir

WORD = "[^\\x20\\x09-\\x0D]+"


def clean_text_weight(text: Column | str = "text") -> Column:
    """Near 1 for plain prose; every hundredth of characters other than letters and white space takes a tenth away."""
    text = F.col(text) if isinstance(text, str) else text
    other = F.length(F.regexp_replace(text, "[\\p{L}\\s]+", "")) / F.greatest(F.length(text), F.lit(1))
    return F.exp(-10 * F.coalesce(other, F.lit(0.0)))


def budgets(sizes: DataFrame, shares: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """Add ``target`` to a table of one row for each source (source, source_size).

    Sources in order of code points, null last, get ``shares`` in turn; the
    targets add up to all sizes.  None is above ``most`` times its source:
    what is above goes to the others in proportion to their shares.
    """
    # Sources are filled up to one level, those that reach their limit first in front.  The level that each
    # would give, were those before it full and all others not, rises up to the true one and falls after it.
    return sizes.sparkSession.sql(
        """
        WITH shared AS (
          SELECT source, source_size, :most * source_size AS full,
                 element_at(:shares, int((row_number() OVER (ORDER BY source NULLS LAST) - 1) % size(:shares)) + 1) AS share
          FROM {sizes}),
        levels AS (
          SELECT *, (sum(source_size) OVER () - sum(full) OVER (filled) + full) / (sum(share) OVER () - sum(share) OVER (filled) + share) AS level
          FROM shared
          WINDOW filled AS (ORDER BY full / share, source NULLS LAST ROWS UNBOUNDED PRECEDING))
        SELECT source, source_size, double(least(full, share * max(level) OVER ())) AS target FROM levels
        """,
        args={"most": most, "shares": F.array(*map(F.lit, shares))},
        sizes=sizes,
    )


def mix(docs: DataFrame, quality: Column | None = None, shares: tuple[int, ...] = (5, 2, 1), most: int = 3, seed: int = 42, bands: int = 4096) -> DataFrame:
    """How many words the mix takes of every row of ``docs`` (doc_id, source, text).

    Returns doc_id, size (words of the text), source_size, target and taken.
    ``taken`` counts repeats: first the whole text as often as its source's
    target holds the whole source, then once more if it is drawn.  The text
    at which a budget ends gives only the words that still fit, so a source
    meets its target to the word.  ``quality`` is a positive weight, by
    default that of clean text; null counts as the least.

    Null and empty texts have the size 0 and nothing is taken; rows without a
    source form one.  Repeated rows are each taken or not.  Times depend on
    ``seed``, doc_id and text alone, so reruns agree.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "mixing")
    text = F.col("text").cast("string")
    weight = F.greatest(F.coalesce(clean_text_weight(text) if quality is None else quality, F.lit(0.0)), F.lit(1e-6))
    # 52 random bits and a half: never 0 or 1.
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text), 12) + F.lit(0.5)) / float(2**52)
    rows = docs.select("doc_id", "source", F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"), (-F.log(chance) / weight).alias("time"))
    rows.withColumn("band", F.least(F.floor(bands * (1 - F.exp(-F.col("time")))), F.lit(bands - 1)).cast("int")).write.parquet(f"{folder}/times")
    rows = spark.read.parquet(f"{folder}/times")

    sums = rows.groupBy("source", "band").agg(F.sum("size").alias("words"))
    sums.write.parquet(f"{folder}/bands")
    sums = spark.read.parquet(f"{folder}/bands")
    plan = budgets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), shares, most)
    plan = plan.withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
    plan = plan.withColumn("rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
    earlier = F.sum("words").over(Window.partitionBy("source").orderBy("band")) - F.col("words")
    limits = sums.withColumn("earlier", earlier).join(plan.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
    limits = limits.select("s", F.col("band").alias("b"), "source_size", "target", "epochs", (F.col("rest") - F.col("earlier")).alias("room"), "words")
    limits.write.parquet(f"{folder}/limits")
    # Read back, the table's size is known, so Spark broadcasts it only if it is small.
    limits = spark.read.parquet(f"{folder}/limits")

    placed = rows.join(limits, F.col("source").eqNullSafe(F.col("s")) & (F.col("band") == F.col("b")))
    split = (F.col("room") > 0) & (F.col("room") < F.col("words"))
    before = F.sum("size").over(Window.partitionBy("source", "band").orderBy("time", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    last = placed.where(split).withColumn("drawn", F.greatest(F.lit(0), F.least("size", F.col("room") - before)))
    others = placed.where(~split).withColumn("drawn", F.when(F.col("room") > 0, F.col("size")).otherwise(0))
    taken = (F.col("epochs") * F.col("size") + F.col("drawn")).cast("long").alias("taken")
    return last.unionByName(others).select("doc_id", "size", "source_size", "target", taken)


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Mix all stored documents."""
    return mix(spark.read.parquet(f"{tables}/documents.parquet"))
