"""Cross-border electricity flows: typing, daily balances, rollups, trends and forecasts.

Flows are energy per interval in eight directed columns (four imports into
the country, four exports out of it) plus the reported net import.  Rows are
never assumed to have a fixed cadence: totals are sums of whatever rows fall
in a period.  Calendar periods are local days in ``tz`` (Europe/Zurich by
default), so clock-change days have 23 or 25 hours.

The hourly file is small and fixed in size; everything after the per-day
aggregation works on one row per day (a few thousand rows), so the window
functions over days run unpartitioned by design.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattframe.functions import json_values as J
from wattframe.functions.sizing import fence
from wattframe.functions.timeparse import local_date, local_iso_with_offset, naive_utc_timestamp, offset_timestamp

ZURICH = "Europe/Zurich"
# Neighbouring countries of the flow columns: imports are XX_CH_MWh, exports CH_XX_MWh.
COUNTRIES = ("AT", "DE", "FR", "IT")
IMPORT_COLUMNS = tuple(f"{c}_CH_MWh" for c in COUNTRIES)
EXPORT_COLUMNS = tuple(f"CH_{c}_MWh" for c in COUNTRIES)
MEASURE_COLUMNS = IMPORT_COLUMNS + EXPORT_COLUMNS
FLOW_COLUMNS = MEASURE_COLUMNS + ("Nettoimport",)

# Meteorological seasons by calendar month.
SEASON_OF_MONTH = {12: "winter", 1: "winter", 2: "winter", 3: "spring", 4: "spring", 5: "spring",
                   6: "summer", 7: "summer", 8: "summer", 9: "autumn", 10: "autumn", 11: "autumn"}


# --- typing ---------------------------------------------------------------------

def type_flows(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw hourly file into typed flows and quarantined rows.

    Exact repeated rows count once.  A row is typed when its ``Datetime`` is
    ISO date-time with an offset or Z; ``ts`` is that instant.  Returns
    ``(typed, quarantine)``.
    """
    distinct = raw.dropDuplicates()
    with_ts = fence(distinct.withColumn("ts", offset_timestamp(F.col("Datetime"))))
    typed = with_ts.where(F.col("ts").isNotNull()).select("ts", *[F.col(c).cast("double") for c in FLOW_COLUMNS])
    quarantine = with_ts.where(F.col("ts").isNull()).drop("ts")
    return typed, quarantine


def _sum_present(cols: tuple[str, ...]) -> Column:
    """Per-row sum of the non-null columns; null when all are null."""
    any_present = F.greatest(*[F.col(c).isNotNull() for c in cols])
    return F.when(any_present, sum((F.coalesce(F.col(c), F.lit(0.0)) for c in cols), F.lit(0.0)))


def daily_totals(flows: DataFrame, tz: str = ZURICH) -> DataFrame:
    """Per local day: rows, each measure's sum (null if none), total imports and exports."""
    rows = flows.withColumns({"day": local_date(F.col("ts"), tz), "_imp": _sum_present(IMPORT_COLUMNS), "_exp": _sum_present(EXPORT_COLUMNS)})
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("hours"),
        *[F.sum(c).alias(c) for c in MEASURE_COLUMNS],
        F.sum("_imp").alias("imports_mwh"),
        F.sum("_exp").alias("exports_mwh"),
        F.sum("Nettoimport").alias("_reported"),
    )


def net_balance(daily: DataFrame) -> DataFrame:
    """Net import (imports - exports) per day beside the reported figure and the difference."""
    net = F.col("imports_mwh") - F.col("exports_mwh")
    return daily.select(
        "day", "imports_mwh", "exports_mwh", net.alias("net_mwh"),
        F.col("_reported").alias("reported_mwh"), (F.col("_reported") - net).alias("difference"),
    )


def rollup(flows: DataFrame, tz: str = ZURICH) -> DataFrame:
    """Totals of every flow column per local day, ISO week (Monday) and month.

    Sums per day first (one partial aggregation over the rows), then each day
    row feeds its day, week and month, so the second aggregation sees three
    rows per day.
    """
    per_day = flows.groupBy(local_date(F.col("ts"), tz).alias("day")).agg(*[F.sum(c).alias(c) for c in FLOW_COLUMNS])
    periods = F.array(
        F.struct(F.lit("day").alias("grain"), F.col("day").alias("period_start")),
        F.struct(F.lit("week").alias("grain"), F.date_trunc("week", "day").cast("date").alias("period_start")),
        F.struct(F.lit("month").alias("grain"), F.trunc("day", "month").alias("period_start")),
    )
    exploded = per_day.select(F.inline(periods), *FLOW_COLUMNS)
    return exploded.groupBy("grain", "period_start").agg(*[F.sum(c).alias(c) for c in FLOW_COLUMNS])


def country_contribution(flows: DataFrame) -> DataFrame:
    """Total, share and rank of each neighbour for imports and for exports over the whole record."""
    totals = flows.agg(*[F.sum(c).alias(c) for c in MEASURE_COLUMNS])
    stack = F.array(
        *[F.struct(F.lit(c).alias("country"), F.lit("import").alias("direction"), F.col(f"{c}_CH_MWh").alias("total_mwh")) for c in COUNTRIES],
        *[F.struct(F.lit(c).alias("country"), F.lit("export").alias("direction"), F.col(f"CH_{c}_MWh").alias("total_mwh")) for c in COUNTRIES],
    )
    long = totals.select(F.inline(stack))
    by_dir = Window.partitionBy("direction")
    return long.select(
        "country", "direction", "total_mwh",
        F.try_divide(F.col("total_mwh"), F.sum("total_mwh").over(by_dir)).alias("share"),
        F.rank().over(by_dir.orderBy(F.col("total_mwh").desc_nulls_last())).alias("rank"),
    )


def hour_gaps(flows: DataFrame, tz: str = ZURICH) -> DataFrame:
    """Hours missing between the first and last ``ts``, and hours given by several distinct rows."""
    counts = flows.groupBy("ts").agg(F.count(F.lit(1)).alias("rows"))
    bounds = flows.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    expected = bounds.select(
        F.explode(F.sequence(F.date_trunc("hour", "lo"), F.col("hi"), F.expr("INTERVAL 1 HOUR"))).alias("ts")
    )
    missing = expected.join(counts, "ts", "left_anti").select("ts", F.lit("missing").alias("issue"), F.lit(0).cast("long").alias("rows"))
    conflicting = counts.where(F.col("rows") > 1).select("ts", F.lit("conflicting").alias("issue"), "rows")
    return missing.unionByName(conflicting).select(
        "ts", local_date(F.col("ts"), tz).alias("day"), local_iso_with_offset(F.col("ts"), tz).alias("local_time"), "issue", "rows"
    )


# --- daily analyses -------------------------------------------------------------------

def season_of(month: Column) -> Column:
    expr = None
    for m, s in SEASON_OF_MONTH.items():
        expr = (F.when(month == m, F.lit(s)) if expr is None else expr.when(month == m, F.lit(s)))
    return expr


def seasonal_profile(net: DataFrame) -> DataFrame:
    """Mean daily imports, exports and net per calendar month and per meteorological season."""
    month = F.month("day")
    levels = F.array(
        F.struct(F.lit("month").alias("level"), season_of(month).alias("season"), month.alias("month")),
        F.struct(F.lit("season").alias("level"), season_of(month).alias("season"), F.lit(None).cast("int").alias("month")),
    )
    rows = net.select(F.inline(levels), "imports_mwh", "exports_mwh", "net_mwh")
    return rows.groupBy("level", "season", "month").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("imports_mwh").alias("mean_imports_mwh"),
        F.avg("exports_mwh").alias("mean_exports_mwh"),
        F.avg("net_mwh").alias("mean_net_mwh"),
    )


MEASURES = ("imports_mwh", "exports_mwh", "net_mwh")


def winter_factor(net: DataFrame) -> DataFrame:
    """Daily factor table ``day, factor, value``: 1 for days in December to February, else 0."""
    winter = F.when(F.month("day").isin(12, 1, 2), F.lit(1.0)).otherwise(F.lit(0.0))
    return net.select("day", F.lit("winter").alias("factor"), winter.alias("value"))


def correlate_with_factors(net: DataFrame, factors: DataFrame) -> DataFrame:
    """Pearson correlation of each daily measure with each daily factor (``day, factor, value``).

    Per (factor, measure), over days where both are present; null when either
    side is constant.  Population moments, so the result does not depend on
    the order of the sums' inputs beyond rounding.
    """
    joined = net.join(factors, "day")
    stack = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("x")) for m in MEASURES])
    long = joined.select("factor", F.col("value").alias("w"), F.inline(stack))
    pair = long.where(F.col("x").isNotNull() & F.col("w").isNotNull())
    stats = pair.groupBy("factor", "measure").agg(
        F.count(F.lit(1)).alias("days"), F.covar_pop("x", "w").alias("_cov"),
        F.stddev_pop("x").alias("_sx"), F.stddev_pop("w").alias("_sw"),
    )
    corr = F.when((F.col("_sx") > 0) & (F.col("_sw") > 0), F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sw")))
    return stats.select("factor", "measure", "days", corr.alias("correlation"))


def winter_correlation(net: DataFrame) -> DataFrame:
    """Pearson correlation of each daily measure with a winter flag; null when either side is constant."""
    return correlate_with_factors(net, winter_factor(net))


def moving_mean(net: DataFrame, days: int = 7) -> DataFrame:
    """Daily imports and exports with a trailing mean over the calendar window of ``days`` days.

    Each day feeds the ``days`` windows that contain it (a fixed fan-out) and
    the windows are grouped by their last day, so no step needs all days in
    one task.  Missing days shrink a window; null values are left out.
    """
    fanned = net.select(
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda k: F.date_add(F.col("day"), k))).alias("end_day"),
        "imports_mwh", "exports_mwh",
    )
    means = fanned.groupBy("end_day").agg(
        F.avg("imports_mwh").alias(f"imports_avg_{days}d"), F.avg("exports_mwh").alias(f"exports_avg_{days}d")
    )
    return net.join(means, net["day"] == means["end_day"], "inner").select(
        "day", "imports_mwh", "exports_mwh", f"imports_avg_{days}d", f"exports_avg_{days}d"
    )


def balance_periods(net: DataFrame) -> DataFrame:
    """Maximal runs of consecutive days that are all net-import, all net-export or all balanced.

    Gaps-and-islands: within one state, consecutive calendar days share
    ``unix_date(day) - row_number``.  A missing day or a null net breaks a run.
    """
    state = F.when(F.col("net_mwh") > 0, "import").when(F.col("net_mwh") < 0, "export").when(F.col("net_mwh") == 0, "balanced")
    rows = net.where(F.col("net_mwh").isNotNull()).select("day", state.alias("state"))
    island = F.unix_date("day") - F.row_number().over(Window.partitionBy("state").orderBy("day"))
    return (
        rows.withColumn("_island", island)
        .groupBy("state", "_island")
        .agg(F.min("day").alias("start_day"), F.max("day").alias("end_day"), F.count(F.lit(1)).cast("int").alias("days"))
        .drop("_island")
    )


def peak_days(net: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` days by total imports and by total exports; the earlier day wins a tie."""
    stack = F.array(
        F.struct(F.lit("import").alias("direction"), F.col("day"), F.col("imports_mwh").alias("total_mwh")),
        F.struct(F.lit("export").alias("direction"), F.col("day"), F.col("exports_mwh").alias("total_mwh")),
    )
    long = net.select(F.inline(stack)).where(F.col("total_mwh").isNotNull())
    rank = F.row_number().over(Window.partitionBy("direction").orderBy(F.col("total_mwh").desc(), F.col("day").asc()))
    return long.withColumn("rank", rank).where(F.col("rank") <= k).select("direction", "rank", "day", "total_mwh")


def _forecast_from(train: DataFrame, origins: DataFrame, horizon: int, lookback: int, min_days: int) -> DataFrame:
    """Linear trend plus mean weekday residual, fitted on the ``lookback`` days up to each origin.

    ``train``: ``day, net_mwh`` with non-null net.  ``origins``: ``origin``.
    Each training day feeds the ``lookback`` origins whose window holds it
    (a fixed fan-out), and all fits reduce to sums per (origin, weekday).
    """
    span = lookback - 1
    fanned = (
        train.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(span))))
        .withColumn("origin", F.date_add("day", F.col("_k")))
        .join(origins, "origin", "left_semi")
        .withColumn("_x", (F.lit(span) - F.col("_k")).cast("double"))
    )
    per_dow = fanned.groupBy("origin", F.dayofweek("day").alias("dow")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("_x").alias("sx"), F.sum("net_mwh").alias("sy"),
        F.sum(F.col("_x") * F.col("_x")).alias("sxx"), F.sum(F.col("_x") * F.col("net_mwh")).alias("sxy"),
    )
    fit = per_dow.groupBy("origin").agg(*[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "sxy")]).where(F.col("n") >= min_days)
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.try_divide(F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy"), denom)
    fit = fit.withColumn("b", F.coalesce(slope, F.lit(0.0))).withColumn("a", (F.col("sy") - F.col("b") * F.col("sx")) / F.col("n"))
    resid = per_dow.join(fit.select("origin", "a", "b"), "origin").select(
        "origin", "dow", ((F.col("sy") - F.col("a") * F.col("n") - F.col("b") * F.col("sx")) / F.col("n")).alias("resid")
    )
    steps = fit.select("origin", "a", "b", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    steps = steps.withColumn("day", F.date_add("origin", F.col("horizon"))).withColumn("dow", F.dayofweek("day"))
    return steps.join(resid, ["origin", "dow"], "left").select(
        "origin", "day", F.col("horizon").cast("int").alias("horizon"),
        (F.col("a") + F.col("b") * (F.lit(span) + F.col("horizon")) + F.coalesce(F.col("resid"), F.lit(0.0))).alias("forecast_mwh"),
    )


def forecast_net_import(net: DataFrame, horizon: int = 7, lookback: int = 28) -> DataFrame:
    """Forecast the days after the last day with a net figure."""
    train = net.where(F.col("net_mwh").isNotNull()).select("day", "net_mwh")
    origin = train.agg(F.max("day").alias("origin"))
    return _forecast_from(train, origin, horizon, lookback, 1).select("day", "horizon", "forecast_mwh")


def forecast_backtest(net: DataFrame, horizon: int = 7, lookback: int = 28, min_days: int = 14) -> DataFrame:
    """Replay the forecast from every day whose window holds at least ``min_days`` net figures."""
    train = net.where(F.col("net_mwh").isNotNull()).select("day", "net_mwh")
    origins = net.select(F.col("day").alias("origin")).distinct()
    fc = _forecast_from(train, origins, horizon, lookback, min_days)
    actual = net.select("day", F.col("net_mwh").alias("actual_mwh"))
    return fc.join(actual, "day", "left").select(
        "origin", "day", "horizon", "forecast_mwh", "actual_mwh", (F.col("forecast_mwh") - F.col("actual_mwh")).alias("error")
    )


# --- per-second feed --------------------------------------------------------------------

KWH_FIELDS = tuple(c.replace("_MWh", "_kWh") for c in MEASURE_COLUMNS)


def parse_flow_messages(messages: DataFrame, repeats: bool = True) -> tuple[DataFrame, DataFrame]:
    """Per-second kWh messages -> rows in the hourly file's MWh schema, and the invalid messages.

    Exact repeated messages (same arrival and payload) count once; pass
    ``repeats=False`` where they have been removed already.  A message
    is valid when it is a UTF-8 JSON object whose ``Datetime`` is naive ISO
    text; each measure is its JSON number divided by 1000 (null otherwise).
    Returns ``(valid, invalid)``.
    """
    distinct = messages.dropDuplicates(["arrival_ts", "payload"]) if repeats else messages
    doc = J.strict_parse_json(J.utf8_text(F.col("payload")))
    parsed = distinct.withColumn("_doc", doc)
    d = F.col("_doc")
    fields = {
        "_is_obj": J.is_object(d),
        "ts": naive_utc_timestamp(J.json_text(d, "$.Datetime")),
        **{mwh: J.json_number(d, f"$.{kwh}") / F.lit(1000.0) for mwh, kwh in zip(MEASURE_COLUMNS, KWH_FIELDS)},
        "Nettoimport": J.json_number(d, "$.Nettoimport") / F.lit(1000.0),
    }
    rows = fence(parsed.withColumns(fields).drop("_doc"))
    ok = F.col("_is_obj") & F.col("ts").isNotNull()
    valid = rows.where(ok).select("ts", *FLOW_COLUMNS)
    invalid = rows.where(~ok).select("arrival_ts", "payload")
    return valid, invalid


def hourly_sums(flows: DataFrame) -> DataFrame:
    """Messages and the sum of each column per UTC hour (0 when a column has no value)."""
    return flows.groupBy(F.date_trunc("hour", "ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in FLOW_COLUMNS],
    )


def daily_from_hourly(hourly: DataFrame, tz: str = ZURICH) -> DataFrame:
    """Local-day totals from hourly sums (every UTC hour lies in one local day for whole-hour zones)."""
    imports = sum((F.col(c) for c in IMPORT_COLUMNS), F.lit(0.0))
    exports = sum((F.col(c) for c in EXPORT_COLUMNS), F.lit(0.0))
    daily = hourly.groupBy(local_date(F.col("hour_start"), tz).alias("day")).agg(
        F.sum("messages").cast("long").alias("messages"),
        F.sum(imports).alias("imports_mwh"),
        F.sum(exports).alias("exports_mwh"),
        F.sum("Nettoimport").alias("reported_mwh"),
    )
    return daily.select("day", "messages", "imports_mwh", "exports_mwh",
                        (F.col("imports_mwh") - F.col("exports_mwh")).alias("net_mwh"), "reported_mwh")


def country_monthly_share(flows: DataFrame, tz: str = ZURICH) -> DataFrame:
    """Per local month: each neighbour's total, share within its direction, and rank.

    One partial aggregation per month over the rows, then the eight columns
    are stacked into (country, direction) rows; the windows run per
    (month, direction) over four rows each.
    """
    monthly = flows.groupBy(F.trunc(local_date(F.col("ts"), tz), "month").alias("month")).agg(
        *[F.sum(c).alias(c) for c in MEASURE_COLUMNS]
    )
    stack = F.array(
        *[F.struct(F.lit(c).alias("country"), F.lit("import").alias("direction"), F.col(f"{c}_CH_MWh").alias("total_mwh")) for c in COUNTRIES],
        *[F.struct(F.lit(c).alias("country"), F.lit("export").alias("direction"), F.col(f"CH_{c}_MWh").alias("total_mwh")) for c in COUNTRIES],
    )
    long = monthly.select("month", F.inline(stack))
    part = Window.partitionBy("month", "direction")
    return long.select(
        "month", "country", "direction", "total_mwh",
        F.try_divide(F.col("total_mwh"), F.sum("total_mwh").over(part)).alias("share"),
        F.rank().over(part.orderBy(F.col("total_mwh").desc_nulls_last())).alias("rank"),
    )


def hourly_profile(flows: DataFrame, tz: str = ZURICH) -> DataFrame:
    """Mean imports, exports and net per local hour of day and meteorological season."""
    local = F.from_utc_timestamp(F.col("ts"), tz)
    imports, exports = _sum_present(IMPORT_COLUMNS), _sum_present(EXPORT_COLUMNS)
    rows = flows.select(
        season_of(F.month(local)).alias("season"), F.hour(local).alias("hour"),
        imports.alias("_imp"), exports.alias("_exp"),
    )
    return rows.groupBy("season", "hour").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg("_imp").alias("mean_imports_mwh"),
        F.avg("_exp").alias("mean_exports_mwh"),
        F.avg(F.col("_imp") - F.col("_exp")).alias("mean_net_mwh"),
    )


def merge_sources(typed: DataFrame, hours: DataFrame) -> DataFrame:
    """Typed flows of the file, and the feed's hourly sums for hours in which the file has no row at all."""
    supplied = typed.select(F.date_trunc("hour", "ts").alias("hour_start")).distinct()
    feed = hours.join(supplied, "hour_start", "left_anti")
    return typed.select("ts", F.lit("file").alias("source"), *FLOW_COLUMNS).unionByName(
        feed.select(F.col("hour_start").alias("ts"), F.lit("feed").alias("source"), *FLOW_COLUMNS)
    )
