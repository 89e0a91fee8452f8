"""Questions about many days at once, answered from validity intervals.

Versions are never paired with each other or with the days asked about.
Every interval is two events, one where it starts and one on the day after
its end.  Events are summed by day before they are shuffled, so however many
versions a key has, no more rows of it meet in one task than there are
different days.  Running sums over these days then tell what holds when.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regledger.schema import KEY, SNAPSHOT_COLUMNS

FROM, TO = "effective_from_dt", "effective_to_dt"


def is_sound(key: str = KEY) -> Column:
    """Whether a version has a key and an interval of at least one day."""
    return F.coalesce(F.col(key).isNotNull() & (F.col(FROM) <= F.col(TO)), F.lit(False))


def _events(spans: DataFrame, by: list[str], start: Column, after: Column, values: dict[str, Column], at: str) -> DataFrame:
    """Changes of the named sums per group and place ``at``: up at ``start``, down again at ``after``."""
    ups = F.struct(start.alias(at), *[v.alias(n) for n, v in values.items()])
    downs = F.struct(after.alias(at), *[(-v).alias(n) for n, v in values.items()])
    events = spans.select(*by, F.explode(F.array(ups, downs)).alias("_e")).select(*by, "_e.*")
    return events.groupBy(*by, at).agg(*[F.sum(n).alias(n) for n in values])


def covered_spans(versions: DataFrame, by: list[str]) -> DataFrame:
    """The longest unbroken stretches of days on which each group has a version.

    Returns ``by``, the first and last day and ``n_versions``, the versions
    inside.  Intervals that overlap or follow on without a day between are
    one stretch.  NULL equals NULL in ``by``; all versions must be sound.
    """
    one = F.lit(1).cast("long")
    day = F.struct(F.col(FROM).alias("day"), one.alias("change"), one.alias("n"))
    after = F.struct(F.date_add(TO, 1).alias("day"), (-one).alias("change"), F.lit(0).cast("long").alias("n"))
    events = versions.select(*by, F.explode(F.array(day, after)).alias("_e")).select(*by, "_e.*")
    events = events.groupBy(*by, "day").agg(F.sum("change").alias("change"), F.sum("n").alias("n"))
    days = Window.partitionBy(*by).orderBy("day")
    begins = (F.sum("change").over(days) - F.col("change") == 0).cast("int")
    spans = events.withColumn("_begins", begins).withColumn("_span", F.sum("_begins").over(days))
    found = spans.groupBy(*by, "_span").agg(F.min("day").alias(FROM), F.date_sub(F.max("day"), 1).alias(TO), F.sum("n").alias("n_versions"))
    return found.drop("_span")


def coalesce_versions(history: DataFrame, key: str = KEY) -> tuple[DataFrame, DataFrame]:
    """(condensed, aside): versions that say the same and touch become one.

    The condensed rows have the nine snapshot columns, their first and last
    day and ``n_versions``.  Versions without a key or start, or that end
    before they start, are set aside as they are.
    """
    return covered_spans(history.where(is_sound(key)), SNAPSHOT_COLUMNS), history.where(~is_sound(key))


def client_status(deals: DataFrame, history: DataFrame, key: str = KEY) -> DataFrame:
    """Whether each deal's client was in the register that day, and in which category.

    ``deals`` has inn_num and deal_dt; all its columns are kept.  is_member
    is NULL without a tax number; n_keys counts the registration numbers
    under which the client was listed; the category is given if all versions
    valid that day have the same one.
    """
    versions = history.where(F.col("inn_num").isNotNull() & (F.col(FROM) <= F.col(TO)))
    category, absent = F.col("msp_category_flg"), F.col("msp_category_flg").isNull().cast("long")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    after = F.date_add(TO, 1)
    listed = _events(covered_spans(versions.where(F.col(key).isNotNull()), ["inn_num", key]), ["inn_num"], F.col(FROM), after, {"n_keys": one}, "day")
    sums = {"n_categories": one, "category": F.coalesce(category.cast("long"), none), "absent": absent}
    kinds = _events(covered_spans(versions, ["inn_num", "msp_category_flg"]), ["inn_num"], F.col(FROM), after, sums, "day")
    asked = deals.where(F.col("inn_num").isNotNull()).select("inn_num", F.col("deal_dt").alias("day")).distinct().withColumn("asked", F.lit(True))

    known = listed.unionByName(kinds, allowMissingColumns=True).unionByName(asked, allowMissingColumns=True)
    days = Window.partitionBy("inn_num").orderBy("day")
    known = known.select("inn_num", "day", "asked", *[F.coalesce(F.sum(c).over(days), none).alias(c) for c in ("n_keys", *sums)]).where("asked")
    agreed = F.when((F.col("n_categories") == 1) & (F.col("absent") == 0), F.col("category")).cast("smallint")
    answers = known.select(F.col("inn_num").alias("_inn"), F.col("day").alias("_day"), (F.col("n_categories") > 0).alias("is_member"), F.col("n_keys").alias("_keys"), agreed.alias("msp_category_flg"))
    told = deals.join(answers, (F.col("inn_num") == F.col("_inn")) & (F.col("deal_dt") == F.col("_day")), "left")
    return told.select(*[deals[c] for c in deals.columns], "is_member", F.coalesce("_keys", none).alias("n_keys"), answers["msp_category_flg"])


def member_spans(history: DataFrame, dumps: DataFrame, key: str = KEY) -> DataFrame:
    """For every key, which one row describes it from which report date on.

    ``dumps`` has a ``report_dt`` for each date of interest.  A span covers
    the dates numbered from ``first`` up to but without ``next``; ``n_rows``
    counts the different rows valid then.  With a single one, msp_type_flg,
    msp_category_flg and employees_cnt are its values.
    """
    dates = dumps.agg(F.sort_array(F.collect_set("report_dt"))).scalar()
    before = lambda day: F.size(F.filter("dates", lambda d: d < day)).cast("int")
    rows = covered_spans(history.where(is_sound(key)), SNAPSHOT_COLUMNS).withColumn("dates", dates)
    rows = rows.withColumns({"_first": before(F.col(FROM)), "_next": before(F.date_add(TO, 1))}).where("_first < _next")
    values = {"n_rows": F.lit(1).cast("long")}
    for c in ("msp_type_flg", "msp_category_flg", "employees_cnt"):
        values[c] = F.coalesce(F.col(c).cast("long"), F.lit(0).cast("long"))
        values[f"no_{c}"] = F.col(c).isNull().cast("long")
    events = _events(rows, [key], F.col("_first"), F.col("_next"), values, "first")
    order = Window.partitionBy(key).orderBy("first")
    spans = events.select(key, "first", F.lead("first").over(order).alias("next"), *[F.sum(c).over(order).alias(c) for c in values]).where("n_rows > 0")
    given = lambda c, kind: F.when((F.col("n_rows") == 1) & (F.col(f"no_{c}") == 0), F.col(c)).cast(kind).alias(c)
    return spans.select(key, "first", "next", "n_rows", given("msp_type_flg", "smallint"), given("msp_category_flg", "smallint"), given("employees_cnt", "int"))


def _on_dates(spans: DataFrame, dumps: DataFrame) -> DataFrame:
    """One row for each report date that a span covers."""
    dates = dumps.agg(F.sort_array(F.collect_set("report_dt"))).scalar()
    return spans.withColumn("report_dt", F.explode(F.slice(dates, F.col("first") + 1, F.col("next") - F.col("first"))))


def unclear_members(spans: DataFrame, dumps: DataFrame, key: str = KEY) -> DataFrame:
    """Keys with several different rows on a report date: report_dt, key, n_rows."""
    return _on_dates(spans.where("n_rows > 1"), dumps).select("report_dt", key, "n_rows")


def register_statistics(spans: DataFrame, dumps: DataFrame) -> DataFrame:
    """Members and their headcount on each report date, by kind and category, by kind, and in all.

    Takes the result of ``member_spans``; keys with several different rows on
    a date are left out.  Members are summed where they come and go, so the
    work does not grow with the number of dates.
    """
    groups = ["msp_type_flg", "msp_category_flg"]
    values = {
        "members": F.lit(1).cast("long"),
        "employees": F.coalesce(F.col("employees_cnt").cast("long"), F.lit(0).cast("long")),
        "no_headcount": F.col("employees_cnt").isNull().cast("long"),
    }
    changes = _events(spans.where("n_rows = 1"), groups, F.col("first"), F.col("next"), values, "first")
    order = Window.partitionBy(*groups).orderBy("first")
    totals = changes.select(*groups, "first", F.lead("first").over(order).alias("next"), *[F.sum(c).over(order).alias(c) for c in values])
    monthly = _on_dates(totals.where("members > 0"), dumps)
    level = F.when(F.grouping("msp_type_flg") == 1, "all").when(F.grouping("msp_category_flg") == 1, "type").otherwise("category")
    sets = [["report_dt", *groups], ["report_dt", "msp_type_flg"], ["report_dt"]]
    sets = [[F.col(c) for c in s] for s in sets]
    found = monthly.groupingSets(sets, "report_dt", *groups).agg(level.alias("level"), *[F.sum(c).alias(c) for c in values])
    return found.select("report_dt", "level", *groups, *values)
