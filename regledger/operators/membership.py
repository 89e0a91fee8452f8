"""Who was listed in which dump, and what changed from one dump to the next.

Dumps are told apart by ``report_dt`` and numbered in order of date, so that
neighbouring dumps have neighbouring numbers.  Rows are reduced to one per
key and dump before anything is ordered; a key never has more rows in a task
than there are dumps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regledger.functions.typing import typed_value_columns
from regledger.schema import KEY, SNAPSHOT_COLUMNS

SPELL_START, SPELL_END = "first_dt", "last_dt"


def _numbered(rows: DataFrame, dumps: DataFrame) -> DataFrame:
    """Add ``dump_no``, the place of report_dt among all of ``dumps``, from 1, and ``n_dates``, their number."""
    dates = dumps.agg(F.sort_array(F.collect_set("report_dt"))).scalar()
    return rows.withColumn("dump_no", F.array_position(dates, F.col("report_dt")).cast("int")).withColumn("n_dates", F.size(dates))


def membership_spells(rows: DataFrame, dumps: DataFrame | None = None, key: str = KEY) -> DataFrame:
    """Unbroken stays: the longest runs of neighbouring dumps that list a key.

    ``rows`` has report_dt and the key; NULL and '' are no key and repeats
    count once.  ``dumps`` names all report dates, also of dumps without rows.
    Returns the key, first_dt, last_dt, n_dumps, returned (not the first
    stay) and is_open (the latest dump still lists it).
    """
    listed = rows.where(F.col(key) != "").select(key, "report_dt").distinct()
    listed = _numbered(listed, rows if dumps is None else dumps)
    order = Window.partitionBy(key).orderBy("dump_no")
    stays = listed.withColumn("_stay", F.col("dump_no") - F.row_number().over(order)).groupBy(key, "_stay").agg(
        F.min("report_dt").alias(SPELL_START),
        F.max("report_dt").alias(SPELL_END),
        F.count("*").alias("n_dumps"),
        F.bool_or(F.col("dump_no") == F.col("n_dates")).alias("is_open"),
    )
    returned = F.row_number().over(Window.partitionBy(key).orderBy("_stay")) > 1
    return stays.select(key, SPELL_START, SPELL_END, "n_dumps", returned.alias("returned"), "is_open")


def _agreed(rows: DataFrame, column: str, key: str) -> DataFrame:
    """(report_dt, key, value): a typed code on which all of a key's text rows of a date agree, else NULL."""
    typed = next(value for name, value, _ in typed_value_columns() if name == column)
    listed = rows.where(F.col(key) != "").select("report_dt", key, typed.alias("_v")).groupBy("report_dt", key)
    same = (F.min("_v") == F.max("_v")) & (F.count("_v") == F.count("*"))
    return listed.agg(F.when(same, F.min("_v")).alias("value"))


def category_flows(rows: DataFrame, key: str = KEY) -> DataFrame:
    """How many keys went from which state to which between neighbouring dumps: report_dt, from_state, to_state, n_keys.

    The state of a listed key is its category, or 'unclear' if its rows
    differ in it or lack it.  An absent key has 'left', or is 'new' if no
    earlier dump lists it; keys absent from both dumps don't count.
    """
    states = _numbered(_agreed(rows, "msp_category_flg", key), rows).withColumn("state", F.coalesce(F.col("value").cast("string"), F.lit("unclear")))
    order = Window.partitionBy(key).orderBy("dump_no")
    states = states.withColumn("before", F.lag(F.struct("dump_no", "state")).over(order)).withColumn("_next", F.lead("dump_no").over(order))
    no = F.col("dump_no")
    came = F.when(F.col("before").isNull(), "new").when(F.col("before.dump_no") < no - 1, "left").otherwise(F.col("before.state"))
    gone = (no < F.col("n_dates")) & F.coalesce(F.col("_next") > no + 1, F.lit(True))
    step = lambda at, start, end: F.struct(at.alias("dump_no"), start.alias("from_state"), end.alias("to_state"))
    steps = F.array_compact(F.array(step(no, came, F.col("state")), F.when(gone, step(no + 1, F.col("state"), F.lit("left")))))
    counts = states.select(F.explode(steps).alias("s")).groupBy("s.dump_no", "s.from_state", "s.to_state").agg(F.count("*").alias("n_keys"))
    dates = _numbered(rows.select("report_dt").distinct(), rows).select("report_dt", "dump_no")
    return counts.join(F.broadcast(dates), "dump_no").select("report_dt", "from_state", "to_state", "n_keys")  # a row for each date


def membership_survival(rows: DataFrame, key: str = KEY) -> DataFrame:
    """How long new members stay, by kind of subject: msp_type_flg, n_dumps, at_risk, ended, share_staying.

    Only first stays whose start was seen count.  Those that the latest dump
    still lists are at risk up to their length but have not ended, so they
    don't shorten the estimate.
    """
    earliest = rows.agg(F.min("report_dt")).scalar()
    stays = membership_spells(rows, key=key).where(~F.col("returned")).where(F.col(SPELL_START) > earliest)
    kinds = _agreed(rows, "msp_type_flg", key).select(key, F.col("report_dt").alias(SPELL_START), F.col("value").alias("msp_type_flg"))
    # From here on there is at most a row for each kind and number of dumps.
    lengths = stays.join(kinds, [key, SPELL_START]).groupBy("msp_type_flg", "n_dumps").agg(F.count("*").alias("n"), F.count_if(~F.col("is_open")).alias("ended"))
    shorter = F.coalesce(F.lag("n_dumps").over(Window.partitionBy("msp_type_flg").orderBy("n_dumps")), F.lit(0))
    every = lengths.withColumn("_shorter", shorter).withColumn("_at", F.explode(F.sequence(F.col("_shorter") + 1, F.col("n_dumps"))))
    found = lambda c: F.when(F.col("_at") == F.col("n_dumps"), F.col(c)).otherwise(0).cast("long").alias(c)
    every = every.select("msp_type_flg", F.col("_at").alias("n_dumps"), found("n"), found("ended"))
    upwards = Window.partitionBy("msp_type_flg").orderBy("n_dumps")
    every = every.withColumn("at_risk", F.sum("n").over(Window.partitionBy("msp_type_flg").orderBy(F.desc("n_dumps"))))
    staying = F.product(1 - F.col("ended") / F.col("at_risk")).over(upwards)
    return every.select("msp_type_flg", "n_dumps", "at_risk", "ended", staying.alias("share_staying"))


def neighbouring_rows(snapshots: DataFrame, key: str = KEY) -> DataFrame:
    """For every key in a typed dump and the one before: its rows in both.

    Returns report_dt, the key, ``old`` and ``new`` (the other snapshot
    columns as a struct) and ``clear``, whether each dump has a single
    different row for the key; only then old and new are the whole truth.
    """
    row = F.struct(*[c for c in SNAPSHOT_COLUMNS if c != key])
    per_dump = snapshots.where(F.col(key).isNotNull()).groupBy("report_dt", key).agg(F.min(row).alias("new"), F.max(row).alias("_other"))
    per_dump = _numbered(per_dump, snapshots).withColumn("_one", F.col("new").eqNullSafe(F.col("_other")))
    order = Window.partitionBy(key).orderBy("dump_no")
    before = F.lag(F.struct("dump_no", "new", "_one")).over(order)
    pairs = per_dump.withColumn("_old", before).where(F.col("_old.dump_no") == F.col("dump_no") - 1)
    return pairs.select("report_dt", key, F.col("_old.new").alias("old"), "new", (F.col("_one") & F.col("_old._one")).alias("clear"))


def field_changes(pairs: DataFrame, key: str = KEY) -> DataFrame:
    """One row for each column that differs between ``old`` and ``new``: report_dt, key, column_nm, old_txt, new_txt.

    Takes the result of ``neighbouring_rows``; unclear keys are left out.
    """
    columns = [c for c in SNAPSHOT_COLUMNS if c != key]
    fields = F.array(*[F.struct(F.lit(c).alias("column_nm"), F.col(f"old.{c}").cast("string").alias("old_txt"), F.col(f"new.{c}").cast("string").alias("new_txt")) for c in columns])
    differing = F.filter(fields, lambda f: ~f["old_txt"].eqNullSafe(f["new_txt"]))
    return pairs.where("clear").select("report_dt", key, F.explode(differing).alias("f")).select("report_dt", key, "f.*")


def reconcile(history: DataFrame, snapshots: DataFrame, key: str = KEY) -> DataFrame:
    """Keys whose versions valid on a report date are not the rows of that day's dump.

    ``snapshots`` holds typed dumps with report_dt.  Rows count once; NULL
    equals NULL.  Returns report_dt, the key, kind ('missing' from the
    history, 'extra' in it, or 'differs'), n_loaded and n_history.

    All dates are compared in one pass.  Versions are shuffled as they are
    and laid out on the dates they cover only then, so that a task holds the
    dates of one small partition, not of a whole file of versions.
    """
    dates = snapshots.agg(F.sort_array(F.collect_set("report_dt"))).scalar()
    valid = F.filter("_dates", lambda d: (d >= F.col("effective_from_dt")) & (d <= F.col("effective_to_dt")))
    kept = history.withColumn("_dates", dates).select(valid.alias("_on"), *SNAPSHOT_COLUMNS, F.lit(False).alias("loaded"))
    both = snapshots.select(F.array("report_dt").alias("_on"), *SNAPSHOT_COLUMNS, F.lit(True).alias("loaded")).unionByName(kept).where(F.col(key).isNotNull())
    both = both.repartition(*SNAPSHOT_COLUMNS).select(F.explode("_on").alias("report_dt"), *SNAPSHOT_COLUMNS, "loaded")
    rows = both.groupBy("report_dt", *SNAPSHOT_COLUMNS).agg(F.bool_or("loaded").alias("in_dump"), F.bool_or(~F.col("loaded")).alias("in_history"))
    keys = rows.groupBy("report_dt", key).agg(
        F.count_if("in_dump").alias("n_loaded"), F.count_if("in_history").alias("n_history"), F.bool_and(F.expr("in_dump AND in_history")).alias("same")
    )
    kind = F.when(F.col("n_history") == 0, "missing").when(F.col("n_loaded") == 0, "extra").otherwise("differs")
    return keys.where("NOT same").select("report_dt", key, kind.alias("kind"), "n_loaded", "n_history")
