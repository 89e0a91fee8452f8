"""What was known when: validity and knowledge of register rows side by side.

When a row was valid, and when that was known, depends only on which dumps
list it.  Most rows share that list with many others, so the periods are
worked out once for each different list, however many rows have it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regledger.schema import KEY, OPEN_DATE, SNAPSHOT_COLUMNS

VALID_FROM, VALID_TO = "valid_from_dt", "valid_to_dt"
KNOWN_FROM, KNOWN_TO = "known_from_ts", "known_to_ts"


def _periods(lists: DataFrame, arrivals: DataFrame) -> DataFrame:
    """For each list of report dates (``listed``): the runs of days that it gives, and when they were known."""
    dumps = arrivals.agg(F.sort_array(F.collect_set(F.struct("report_dt", "arrived_ts")))).scalar()  # one for each date
    moments = F.array_sort(F.array_distinct(F.transform("_dumps", lambda d: d["arrived_ts"])))
    at = lists.withColumn("_dumps", dumps).withColumn("_moments", moments).select("*", F.posexplode("_moments").alias("_no", "_at"))
    arrived = F.transform(F.filter("_dumps", lambda d: d["arrived_ts"] <= F.col("_at")), lambda d: d["report_dt"])

    # The days on which the register starts or stops to have the row, in turn.
    has = lambda day: F.coalesce(F.array_contains("listed", day), F.lit(False))
    turns = F.filter("_arrived", lambda day, i: has(day) != has(F.when(i > 0, F.get("_arrived", i - 1))))
    run = lambda day, i: F.struct(day.alias("start"), F.coalesce(F.date_sub(F.get("_turns", i + 1), 1), F.lit(OPEN_DATE)).alias("end"), (i % 2 == 0).alias("has"))
    at = at.withColumn("_arrived", arrived).withColumn("_turns", turns)
    runs = at.select("listed", "_moments", "_no", "_at", F.explode(F.transform("_turns", run)).alias("r")).where("r.has")

    # Neighbouring moments with the same run are one period.
    same = ["listed", "r.start", "r.end"]
    spans = runs.withColumn("_span", F.col("_no") - F.row_number().over(Window.partitionBy(*same).orderBy("_no")))
    found = spans.groupBy(F.col("listed"), F.col("r.start").alias(VALID_FROM), F.col("r.end").alias(VALID_TO), "_span").agg(
        F.min("_at").alias(KNOWN_FROM), F.max("_no").alias("_last"), F.first("_moments").alias("_moments")
    )
    return found.select("listed", VALID_FROM, VALID_TO, KNOWN_FROM, F.get("_moments", F.col("_last") + 1).alias(KNOWN_TO))


def history_as_known(snapshots: DataFrame, arrivals: DataFrame, key: str = KEY) -> DataFrame:
    """For every different row, the runs of days it applied and the time during which the dumps said so.

    ``snapshots`` holds typed dumps with report_dt, ``arrivals`` a report_dt
    and arrived_ts for each of them.  A dump holds from its report date until
    the next one known at the time.  Adds valid_from_dt and valid_to_dt, both
    inclusive, known_from_ts, and known_to_ts, exclusive and NULL while the
    run still stands.  Rows without a key are left out, repeats count once.
    """
    rows = snapshots.where(F.col(key).isNotNull()).groupBy(*SNAPSHOT_COLUMNS).agg(F.sort_array(F.collect_set("report_dt")).alias("listed"))
    periods = _periods(rows.select("listed").distinct(), arrivals)
    return rows.join(periods, "listed").select(*SNAPSHOT_COLUMNS, VALID_FROM, VALID_TO, KNOWN_FROM, KNOWN_TO)


def as_known(known: DataFrame, day, moment) -> DataFrame:
    """The register of ``day`` as the dumps that had arrived by ``moment`` gave it: the nine snapshot columns."""
    day, moment = F.lit(day).cast("date"), F.lit(moment).cast("timestamp")
    valid = (F.col(VALID_FROM) <= day) & (day <= F.col(VALID_TO))
    told = (F.col(KNOWN_FROM) <= moment) & F.coalesce(moment < F.col(KNOWN_TO), F.lit(True))
    return known.where(valid & told).select(*SNAPSHOT_COLUMNS)
