"""Assets, signals and measurements: typing the text dumps, integrity report and series queries.

The dumps hold every field as text.  Ids are trimmed base-10 integers,
coordinates trimmed decimals with a point; anything else becomes null and is
reported, never guessed.  Both spellings of the asset key (``AssetID`` in the
asset dump, ``AssetId`` in the signal dump) become ``asset_id``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattframe.functions.sizing import broadcast_if_small

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def int_text(text: Column) -> Column:
    """Trimmed base-10 integer text as bigint, else null."""
    t = F.trim(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def decimal_text(text: Column) -> Column:
    """Trimmed decimal text with a point as double, else null (a decimal comma is not accepted)."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def typed_assets(raw: DataFrame) -> DataFrame:
    """Distinct typed asset rows: asset_id, latitude, longitude, description."""
    return _asset_rows(raw).distinct()


def _asset_rows(raw: DataFrame) -> DataFrame:
    return raw.select(
        int_text(F.col("AssetID")).alias("asset_id"),
        decimal_text(F.col("Latitude")).alias("latitude"),
        decimal_text(F.col("Longitude")).alias("longitude"),
        F.col("descri").alias("description"),
    )


def typed_signals(raw: DataFrame) -> DataFrame:
    """Distinct typed signal rows: signal_id, signal_gid, signal_name, asset_id, unit."""
    return _signal_rows(raw).distinct()


def _signal_rows(raw: DataFrame) -> DataFrame:
    return raw.select(
        int_text(F.col("SignalId")).alias("signal_id"),
        F.col("SignalGId").alias("signal_gid"),
        F.col("SignalName").alias("signal_name"),
        int_text(F.col("AssetId")).alias("asset_id"),
        F.col("Unit").alias("unit"),
    )


def typed_measurements(raw: DataFrame) -> DataFrame:
    """Distinct measurement rows (exact repeats removed; NaN equals NaN, null equals null)."""
    return raw.select("signal_id", "ts", "value").distinct()


def valid_values(measurements: DataFrame) -> DataFrame:
    return measurements.where(F.col("value").isNotNull() & ~F.isnan("value"))


def import_report(raw_assets: DataFrame, raw_signals: DataFrame, raw_measurements: DataFrame) -> DataFrame:
    """Integrity report rows ``entity, issue, key, rows`` over the three dumps; only issues found are listed.

    Entities are ``asset``, ``signal`` and ``measurement``.  The id lists used
    for orphan checks are broadcast after a size check.
    """
    assets, signals = typed_assets(raw_assets), typed_signals(raw_signals)
    meas_rows = raw_measurements.select("signal_id", "ts", "value")
    meas_groups = meas_rows.groupBy("signal_id", "ts", "value").agg(F.count(F.lit(1)).alias("_n"))
    meas = meas_groups.drop("_n")

    def repeated(entity: str, typed_rows: DataFrame) -> DataFrame:
        """Input rows minus distinct typed rows, in one aggregation over the grouped rows."""
        grouped = typed_rows.groupBy(*typed_rows.columns).agg(F.count(F.lit(1)).alias("_n"))
        return grouped.agg((F.sum("_n") - F.count(F.lit(1))).alias("rows")).select(
            F.lit(entity).alias("entity"), F.lit("repeated_rows").alias("issue"), F.lit(None).cast("string").alias("key"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        )

    def bad_key(entity: str, typed: DataFrame, id_col: str) -> DataFrame:
        return typed.where(F.col(id_col).isNull()).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(entity).alias("entity"), F.lit("bad_key").alias("issue"), F.lit(None).cast("string").alias("key"), "rows"
        )

    def keyed(entity: str, issue: str, df: DataFrame, id_col: str, having: Column | None = None) -> DataFrame:
        g = df.groupBy(id_col).agg(F.count(F.lit(1)).alias("rows"))
        if having is not None:
            g = g.where(having)
        return g.select(F.lit(entity).alias("entity"), F.lit(issue).alias("issue"), F.col(id_col).cast("string").alias("key"), "rows")

    asset_ids = broadcast_if_small(assets.where(F.col("asset_id").isNotNull()).select("asset_id").distinct())
    signal_ids = broadcast_if_small(signals.where(F.col("signal_id").isNotNull()).select("signal_id").distinct())
    orphan_signals = signals.join(asset_ids, "asset_id", "left_anti")
    orphan_meas = meas.join(signal_ids, "signal_id", "left_anti")
    parts = [
        repeated("asset", _asset_rows(raw_assets)),
        repeated("signal", _signal_rows(raw_signals)),
        meas_groups.agg((F.sum("_n") - F.count(F.lit(1))).alias("rows")).select(
            F.lit("measurement").alias("entity"), F.lit("repeated_rows").alias("issue"), F.lit(None).cast("string").alias("key"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        ),
        bad_key("asset", assets, "asset_id"),
        bad_key("signal", signals, "signal_id"),
        bad_key("measurement", meas, "signal_id"),
        keyed("asset", "duplicate_key", assets.where(F.col("asset_id").isNotNull()), "asset_id", F.col("rows") > 1),
        keyed("signal", "duplicate_key", signals.where(F.col("signal_id").isNotNull()), "signal_id", F.col("rows") > 1),
        keyed("asset", "bad_coordinate",
              assets.where(F.col("asset_id").isNotNull() & (F.col("latitude").isNull() | F.col("longitude").isNull())), "asset_id"),
        keyed("signal", "orphan", orphan_signals, "signal_id"),
        keyed("measurement", "orphan", orphan_meas, "signal_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("rows") > 0)


def list_assets(assets: DataFrame) -> DataFrame:
    return assets.where(F.col("asset_id").isNotNull()).select("asset_id", "latitude", "longitude", "description")


def signals_for_assets(signals: DataFrame, asset_ids: Sequence[int]) -> DataFrame:
    return signals.where(F.col("asset_id").isin(list(asset_ids))).select("signal_id", "signal_gid", "signal_name", "asset_id", "unit")


def _time_range(start: datetime | str, end: datetime | str | None) -> Column:
    cond = F.col("ts") >= F.lit(start).cast("timestamp")
    if end is not None:
        cond = cond & (F.col("ts") < F.lit(end).cast("timestamp"))
    return cond


def measurements_for_signal(raw_measurements: DataFrame, signal_id: int, start: datetime | str, end: datetime | str | None) -> DataFrame:
    """Distinct rows of one signal in [start, end); filters run before the distinct and reach the scan."""
    return typed_measurements(raw_measurements.where((F.col("signal_id") == F.lit(signal_id)) & _time_range(start, end)))


def asset_names(assets: DataFrame) -> DataFrame:
    """Per asset id: the smallest non-null description among its rows."""
    return assets.where(F.col("asset_id").isNotNull()).groupBy("asset_id").agg(F.min("description").alias("asset_name"))


def select_series(assets: DataFrame, signals: DataFrame, raw_measurements: DataFrame, asset_ids: Sequence[int],
                  signal_ids: Sequence[int] | None, start: datetime | str, end: datetime | str | None) -> DataFrame:
    """Labeled series of the chosen signals of the chosen assets in [start, end).

    The chosen assets and signals are small selections and are broadcast
    after a size check; measurements are filtered at the scan first.
    """
    names = asset_names(assets.where(F.col("asset_id").isin(list(asset_ids))))
    chosen = signals.where(F.col("asset_id").isin(list(asset_ids)) & F.col("signal_id").isNotNull())
    if signal_ids is not None:
        chosen = chosen.where(F.col("signal_id").isin(list(signal_ids)))
    labels = chosen.join(names, "asset_id", "left").select("asset_id", "asset_name", "signal_id", "signal_name", "unit")
    labels = broadcast_if_small(labels)
    # only the chosen signals' rows reach the shuffle that removes repeats
    wanted = raw_measurements.where(_time_range(start, end)).join(broadcast_if_small(labels.select("signal_id").distinct()), "signal_id", "left_semi")
    meas = typed_measurements(wanted)
    return meas.join(labels, "signal_id", "inner").select(
        "asset_id", "asset_name", "signal_id", "signal_name", "unit", "ts", "value"
    )


def threshold_outliers(measurements: DataFrame, signal_id: int, threshold: float = 0.0) -> DataFrame:
    """Distinct points of one signal strictly above ``threshold`` (NaN and null are not outliers)."""
    m = typed_measurements(measurements.where(F.col("signal_id") == F.lit(signal_id)))
    v = F.col("value")
    return m.where(v.isNotNull() & ~F.isnan(v) & (v > F.lit(threshold))).select(
        "ts", F.date_format("ts", "dd-MM-yyyy").alias("date"), "value", (v - F.lit(threshold)).alias("error")
    )


def hourly_means(measurements: DataFrame) -> DataFrame:
    """Hourly count, mean, minimum and maximum per signal over distinct valid rows."""
    m = valid_values(typed_measurements(measurements))
    return m.groupBy("signal_id", F.date_trunc("hour", "ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
    )


def daily_outliers(signals: DataFrame, measurements: DataFrame, thresholds: Mapping[str, float]) -> DataFrame:
    """Days on which a signal's mean exceeds the threshold of its unit.

    Signals need exactly one distinct unit with a threshold; the per-signal
    unit table is broadcast after a size check.
    """
    limits = F.create_map(*[x for u, t in thresholds.items() for x in (F.lit(u), F.lit(float(t)))])
    units = (
        signals.where(F.col("signal_id").isNotNull())
        .groupBy("signal_id")
        .agg(F.count_distinct("unit").alias("_units"), F.max("unit").alias("unit"))
        .where(F.col("_units") == 1)
        .withColumn("threshold", F.element_at(limits, F.col("unit")))
        .where(F.col("threshold").isNotNull())
        .select("signal_id", "unit", "threshold")
    )
    daily = valid_values(typed_measurements(measurements)).groupBy("signal_id", F.to_date("ts").alias("day")).agg(F.avg("value").alias("value"))
    return daily.join(broadcast_if_small(units), "signal_id").where(F.col("value") > F.col("threshold")).select(
        "signal_id", "unit", F.date_format("day", "dd-MM-yyyy").alias("date"), "value", (F.col("value") - F.col("threshold")).alias("error")
    )


def latest_value(measurements: DataFrame) -> DataFrame:
    """Latest valid measurement per signal; the greatest value wins a tie on time."""
    return (
        valid_values(measurements).groupBy("signal_id")
        .agg(F.max(F.struct("ts", "value")).alias("_last"))
        .select("signal_id", "_last.ts", "_last.value")
    )


def asset_catalog(assets: DataFrame, signals: DataFrame, measurements: DataFrame) -> DataFrame:
    """Per asset: name, number of signals, distinct measurements and their time span.

    Measurements are reduced to one row per signal before meeting the
    asset-signal pairs, so the join never sees raw rows.
    """
    names = asset_names(assets)
    pairs = signals.where(F.col("asset_id").isNotNull() & F.col("signal_id").isNotNull()).select("asset_id", "signal_id").distinct()
    per_signal = typed_measurements(measurements).groupBy("signal_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    per_asset = pairs.join(per_signal, "signal_id", "left").groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("signals"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("measurements"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
    )
    return names.join(per_asset, "asset_id", "left").select(
        "asset_id", "asset_name", F.coalesce("signals", F.lit(0)).cast("long").alias("signals"),
        F.coalesce("measurements", F.lit(0)).cast("long").alias("measurements"), "first_ts", "last_ts",
    )
