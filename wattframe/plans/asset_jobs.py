"""Asset, signal, measurement and geodata jobs over a folder of input tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.operators import geo as G
from wattframe.operators import grid_model as M
from wattframe.operators.sensors import read_sensor_registry
from wattframe.session import ensure_utc, scratch_path
from wattframe.sources.tables import read_table, write_table

# Daily-mean limits per signal unit used by the outlier job by default.
UNIT_THRESHOLDS = {"kV": 112.0, "kW": 2600.0, "A": 415.0, "MW": 83.0, "Hz": 51.5, "MVAr": 15.5}


def _raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, folder, name)


def assets(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct typed asset rows."""
    return M.typed_assets(_raw(spark, folder, "assets"))


def signals(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct typed signal rows."""
    return M.typed_signals(_raw(spark, folder, "signals"))


def grid_model_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import the asset, signal and measurement dumps as typed tables; returns the report of their integrity."""
    return publish_grid_model(spark, folder, scratch_path(spark, "grid-model"))


def list_assets(spark: SparkSession, folder: str) -> DataFrame:
    """All assets with numeric coordinates."""
    return M.list_assets(assets(spark, folder))


def signals_for_asset(spark: SparkSession, folder: str, asset_ids: Sequence[int] = (1, 2)) -> DataFrame:
    """Signals of the chosen assets."""
    return M.signals_for_assets(signals(spark, folder), asset_ids)


def measurements_for_signal(spark: SparkSession, folder: str, signal_id: int = 1,
                            start: datetime | str = "2026-02-03 00:00:00", end: datetime | str | None = "2026-02-10 00:00:00") -> DataFrame:
    """One signal's distinct measurements in [start, end)."""
    return M.measurements_for_signal(_raw(spark, folder, "measurements"), signal_id, start, end)


def select_series(spark: SparkSession, folder: str, asset_ids: Sequence[int] = (1, 2, 3), signal_ids: Sequence[int] | None = None,
                  start: datetime | str = "2026-02-03 00:00:00", end: datetime | str | None = "2026-02-04 00:00:00") -> DataFrame:
    """Labeled series of chosen assets and signals in [start, end)."""
    return M.select_series(assets(spark, folder), signals(spark, folder), _raw(spark, folder, "measurements"),
                           asset_ids, signal_ids, start, end)


def threshold_outliers(spark: SparkSession, folder: str, signal_id: int = 1, threshold: float = 112.0) -> DataFrame:
    """A signal's points strictly above ``threshold``, with the excess."""
    return M.threshold_outliers(_raw(spark, folder, "measurements"), signal_id, threshold)


def signal_hourly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mean, minimum, maximum and count per signal."""
    return M.hourly_means(_raw(spark, folder, "measurements"))


def signal_daily_outliers(spark: SparkSession, folder: str, thresholds: Mapping[str, float] = UNIT_THRESHOLDS) -> DataFrame:
    """Days on which a signal's mean exceeds its unit's threshold."""
    return M.daily_outliers(signals(spark, folder), _raw(spark, folder, "measurements"), thresholds)


def signal_latest_value(spark: SparkSession, folder: str) -> DataFrame:
    """The latest valid measurement per signal."""
    return M.latest_value(_raw(spark, folder, "measurements"))


def asset_signal_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset: name, signals, measurements and time span."""
    return M.asset_catalog(assets(spark, folder), signals(spark, folder), _raw(spark, folder, "measurements"))


def zones_at_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Every restriction zone containing each asset (assets outside all zones kept)."""
    return G.zones_at_points(G.asset_points(assets(spark, folder)), _raw(spark, folder, "zones"))


def population_at_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Population of the grid cell under each asset."""
    return G.population_at_points(G.asset_points(assets(spark, folder)), _raw(spark, folder, "population_grid"))


def asset_flight_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset: population and the zones it lies in."""
    points = G.asset_points(assets(spark, folder))
    return G.flight_report(
        G.population_at_points(points, _raw(spark, folder, "population_grid")),
        G.zones_at_points(points, _raw(spark, folder, "zones")),
    )


def sensor_asset_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every registered sensor with its nearest asset and the distance, written as a table."""
    out = scratch_path(spark, "sensor-asset-links")
    sensors = read_sensor_registry(_raw(spark, folder, "sensor_registry")).select("sensor_id", "lat", "lng")
    points = G.asset_points(assets(spark, folder)).select(F.col("asset_id").alias("target"), F.col("latitude").alias("lat"), F.col("longitude").alias("lng"))
    targets = write_table(G.on_sphere(points), f"{out}/assets")
    nearest = G.nearest_places(sensors, targets, write_table(G.cell_tree(targets), f"{out}/cells"))
    links = sensors.join(nearest, ["lat", "lng"], "left").select("sensor_id", F.col("target").alias("asset_id"), "distance_km")
    return write_table(links, f"{out}/links")


def zone_results_flatten(spark: SparkSession, folder: str, lang: str = "en") -> DataFrame:
    """One row per zone in stored lookup responses, with text in ``lang``; bodies without zones go to a quarantine table."""
    return publish_zone_results(spark, folder, scratch_path(spark, "zone-results"), lang)


def publish_grid_model(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write typed assets, signals and measurements and the integrity report under ``out``; returns the report."""
    raw_a, raw_s, raw_m = _raw(spark, folder, "assets"), _raw(spark, folder, "signals"), _raw(spark, folder, "measurements")
    write_table(M.typed_assets(raw_a), f"{out}/assets")
    write_table(M.typed_signals(raw_s), f"{out}/signals")
    write_table(M.typed_measurements(raw_m).withColumn("date", F.to_date("ts")), f"{out}/measurements", partition_by="date")
    return write_table(M.import_report(raw_a, raw_s, raw_m), f"{out}/report")


def publish_zone_results(spark: SparkSession, folder: str, out: str, lang: str = "en") -> DataFrame:
    """Write flattened zone results and the quarantined response bodies under ``out``; returns the zones."""
    zones, quarantine = G.flatten_zone_results(_raw(spark, folder, "zone_responses"), lang)
    write_table(quarantine, f"{out}/quarantine")
    return write_table(zones, f"{out}/zones")


# --- Reference SQL (DuckDB dialect) -----------------------------------------------
# Each constant states, over the raw input tables registered as views under
# their table names (session time zone UTC), what the job of the same name
# returns.  The tests run both and compare.

_TYPED_ASSETS = r"""
typed_assets AS (
  SELECT DISTINCT
    CASE WHEN regexp_full_match(trim(AssetID), '[+-]?[0-9]+') THEN TRY_CAST(trim(AssetID) AS BIGINT) END AS asset_id,
    CASE WHEN regexp_full_match(trim(Latitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(Latitude) AS DOUBLE) END AS latitude,
    CASE WHEN regexp_full_match(trim(Longitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(Longitude) AS DOUBLE) END AS longitude,
    descri AS description
  FROM assets
)"""

LIST_ASSETS = "WITH " + _TYPED_ASSETS + """
SELECT asset_id, latitude, longitude, description FROM typed_assets WHERE asset_id IS NOT NULL"""

SIGNALS_FOR_ASSET = r"""
WITH typed_signals AS (
  SELECT DISTINCT
    CASE WHEN regexp_full_match(trim(SignalId), '[+-]?[0-9]+') THEN TRY_CAST(trim(SignalId) AS BIGINT) END AS signal_id,
    SignalGId AS signal_gid, SignalName AS signal_name,
    CASE WHEN regexp_full_match(trim(AssetId), '[+-]?[0-9]+') THEN TRY_CAST(trim(AssetId) AS BIGINT) END AS asset_id,
    Unit AS unit
  FROM signals
)
SELECT signal_id, signal_gid, signal_name, asset_id, unit FROM typed_signals WHERE asset_id IN (1, 2)"""

MEASUREMENTS_FOR_SIGNAL = """
SELECT DISTINCT signal_id, ts, value FROM measurements
WHERE signal_id = 1 AND ts >= TIMESTAMPTZ '2026-02-03 00:00:00+00' AND ts < TIMESTAMPTZ '2026-02-10 00:00:00+00'"""

THRESHOLD_OUTLIERS = """
SELECT ts, strftime(ts, '%d-%m-%Y') AS date, value, value - 112.0 AS error
FROM (SELECT DISTINCT signal_id, ts, value FROM measurements WHERE signal_id = 1)
WHERE value IS NOT NULL AND NOT isnan(value) AND value > 112.0"""

SIGNAL_HOURLY_MEANS = """
SELECT signal_id, date_trunc('hour', ts) AS hour_start, count(*) AS readings,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM (SELECT DISTINCT signal_id, ts, value FROM measurements)
WHERE value IS NOT NULL AND NOT isnan(value)
GROUP BY 1, 2"""

SIGNAL_LATEST_VALUE = """
SELECT signal_id, ts, value FROM measurements
WHERE value IS NOT NULL AND NOT isnan(value)
QUALIFY row_number() OVER (PARTITION BY signal_id ORDER BY ts DESC, value DESC) = 1"""

POPULATION_AT_ASSETS = "WITH " + _TYPED_ASSETS + """,
points AS (
  SELECT DISTINCT asset_id, latitude, longitude FROM typed_assets
  WHERE asset_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
grid AS (SELECT DISTINCT ON (cell_x, cell_y) cell_x, cell_y, population FROM population_grid),
keyed AS (
  SELECT *, CAST(floor(longitude * 100.0) AS BIGINT) AS cell_x, CAST(floor(latitude * 100.0) AS BIGINT) AS cell_y FROM points
)
SELECT k.asset_id, k.latitude, k.longitude, k.cell_x, k.cell_y, g.population
FROM keyed k LEFT JOIN grid g ON g.cell_x = k.cell_x AND g.cell_y = k.cell_y"""

_TYPED_SIGNALS = r"""
typed_signals AS (
  SELECT DISTINCT
    CASE WHEN regexp_full_match(trim(SignalId), '[+-]?[0-9]+') THEN TRY_CAST(trim(SignalId) AS BIGINT) END AS signal_id,
    SignalGId AS signal_gid, SignalName AS signal_name,
    CASE WHEN regexp_full_match(trim(AssetId), '[+-]?[0-9]+') THEN TRY_CAST(trim(AssetId) AS BIGINT) END AS asset_id,
    Unit AS unit
  FROM signals
)"""

SELECT_SERIES = "WITH " + _TYPED_ASSETS + "," + _TYPED_SIGNALS + """,
names AS (SELECT asset_id, min(description) AS asset_name FROM typed_assets WHERE asset_id IN (1, 2, 3) GROUP BY asset_id),
chosen AS (
  SELECT s.asset_id, n.asset_name, s.signal_id, s.signal_name, s.unit
  FROM typed_signals s LEFT JOIN names n ON n.asset_id = s.asset_id
  WHERE s.asset_id IN (1, 2, 3) AND s.signal_id IS NOT NULL
),
m AS (
  SELECT DISTINCT signal_id, ts, value FROM measurements
  WHERE ts >= TIMESTAMPTZ '2026-02-03 00:00:00+00' AND ts < TIMESTAMPTZ '2026-02-04 00:00:00+00'
)
SELECT c.asset_id, c.asset_name, c.signal_id, c.signal_name, c.unit, m.ts, m.value
FROM m JOIN chosen c ON c.signal_id = m.signal_id"""

ASSET_SIGNAL_CATALOG = "WITH " + _TYPED_ASSETS + "," + _TYPED_SIGNALS + """,
names AS (SELECT asset_id, min(description) AS asset_name FROM typed_assets WHERE asset_id IS NOT NULL GROUP BY asset_id),
pairs AS (SELECT DISTINCT asset_id, signal_id FROM typed_signals WHERE asset_id IS NOT NULL AND signal_id IS NOT NULL),
per_signal AS (
  SELECT signal_id, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts
  FROM (SELECT DISTINCT signal_id, ts, value FROM measurements) GROUP BY signal_id
),
per_asset AS (
  SELECT p.asset_id, count(*) AS signals, CAST(coalesce(sum(ps.n), 0) AS BIGINT) AS measurements,
         min(ps.first_ts) AS first_ts, max(ps.last_ts) AS last_ts
  FROM pairs p LEFT JOIN per_signal ps ON ps.signal_id = p.signal_id GROUP BY p.asset_id
)
SELECT n.asset_id, n.asset_name, CAST(coalesce(pa.signals, 0) AS BIGINT) AS signals,
       CAST(coalesce(pa.measurements, 0) AS BIGINT) AS measurements, pa.first_ts, pa.last_ts
FROM names n LEFT JOIN per_asset pa ON pa.asset_id = n.asset_id"""

SIGNAL_DAILY_OUTLIERS = "WITH " + _TYPED_SIGNALS + """,
units AS (
  SELECT signal_id, max(unit) AS unit FROM typed_signals WHERE signal_id IS NOT NULL
  GROUP BY signal_id HAVING count(DISTINCT unit) = 1
),
limits AS (SELECT * FROM (VALUES ('kV', 112.0), ('kW', 2600.0), ('A', 415.0), ('MW', 83.0), ('Hz', 51.5), ('MVAr', 15.5)) t(unit, threshold)),
daily AS (
  SELECT signal_id, CAST(ts AS DATE) AS day, avg(value) AS value
  FROM (SELECT DISTINCT signal_id, ts, value FROM measurements)
  WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2
)
SELECT d.signal_id, u.unit, strftime(d.day, '%d-%m-%Y') AS date, d.value, d.value - l.threshold AS error
FROM daily d JOIN units u ON u.signal_id = d.signal_id JOIN limits l ON l.unit = u.unit
WHERE d.value > l.threshold"""

GRID_MODEL_IMPORT = r"""
WITH asset_rows AS (
  SELECT CASE WHEN regexp_full_match(trim(AssetID), '[+-]?[0-9]+') THEN TRY_CAST(trim(AssetID) AS BIGINT) END AS asset_id,
         CASE WHEN regexp_full_match(trim(Latitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(Latitude) AS DOUBLE) END AS latitude,
         CASE WHEN regexp_full_match(trim(Longitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(Longitude) AS DOUBLE) END AS longitude,
         descri AS description
  FROM assets
),
signal_rows AS (
  SELECT CASE WHEN regexp_full_match(trim(SignalId), '[+-]?[0-9]+') THEN TRY_CAST(trim(SignalId) AS BIGINT) END AS signal_id,
         SignalGId AS signal_gid, SignalName AS signal_name,
         CASE WHEN regexp_full_match(trim(AssetId), '[+-]?[0-9]+') THEN TRY_CAST(trim(AssetId) AS BIGINT) END AS asset_id,
         Unit AS unit
  FROM signals
),
a AS (SELECT DISTINCT * FROM asset_rows),
s AS (SELECT DISTINCT * FROM signal_rows),
m AS (SELECT DISTINCT signal_id, ts, value FROM measurements),
report AS (
  SELECT 'asset' AS entity, 'repeated_rows' AS issue, CAST(NULL AS VARCHAR) AS key,
         (SELECT count(*) FROM asset_rows) - (SELECT count(*) FROM a) AS rows
  UNION ALL SELECT 'signal', 'repeated_rows', NULL, (SELECT count(*) FROM signal_rows) - (SELECT count(*) FROM s)
  UNION ALL SELECT 'measurement', 'repeated_rows', NULL, (SELECT count(*) FROM measurements) - (SELECT count(*) FROM m)
  UNION ALL SELECT 'asset', 'bad_key', NULL, count(*) FROM a WHERE asset_id IS NULL
  UNION ALL SELECT 'signal', 'bad_key', NULL, count(*) FROM s WHERE signal_id IS NULL
  UNION ALL SELECT 'measurement', 'bad_key', NULL, count(*) FROM m WHERE signal_id IS NULL
  UNION ALL SELECT 'asset', 'duplicate_key', CAST(asset_id AS VARCHAR), count(*) FROM a WHERE asset_id IS NOT NULL GROUP BY asset_id HAVING count(*) > 1
  UNION ALL SELECT 'signal', 'duplicate_key', CAST(signal_id AS VARCHAR), count(*) FROM s WHERE signal_id IS NOT NULL GROUP BY signal_id HAVING count(*) > 1
  UNION ALL SELECT 'asset', 'bad_coordinate', CAST(asset_id AS VARCHAR), count(*) FROM a
            WHERE asset_id IS NOT NULL AND (latitude IS NULL OR longitude IS NULL) GROUP BY asset_id
  UNION ALL SELECT 'signal', 'orphan', CAST(signal_id AS VARCHAR), count(*) FROM s
            WHERE asset_id IS NULL OR asset_id NOT IN (SELECT asset_id FROM a WHERE asset_id IS NOT NULL) GROUP BY signal_id
  UNION ALL SELECT 'measurement', 'orphan', CAST(signal_id AS VARCHAR), count(*) FROM m
            WHERE signal_id IS NULL OR signal_id NOT IN (SELECT signal_id FROM s WHERE signal_id IS NOT NULL) GROUP BY signal_id
)
SELECT entity, issue, key, CAST(rows AS BIGINT) AS rows FROM report WHERE rows > 0"""

_ZONE_HITS = "WITH " + _TYPED_ASSETS + """,
points AS (
  SELECT DISTINCT asset_id, latitude, longitude FROM typed_assets
  WHERE asset_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
z AS (SELECT zone_id, ring, len(ring) AS n FROM zones WHERE ring IS NOT NULL AND len(list_distinct(ring)) >= 3),
hits AS (
  SELECT DISTINCT p.asset_id, p.latitude, p.longitude, z.zone_id
  FROM points p JOIN z ON list_sum(list_transform(range(z.n), lambda i:
      CASE WHEN ((z.ring[i + 1].y > p.latitude) != (z.ring[(i + 1) % z.n + 1].y > p.latitude))
            AND p.longitude < (z.ring[(i + 1) % z.n + 1].x - z.ring[i + 1].x) * (p.latitude - z.ring[i + 1].y)
                              / (z.ring[(i + 1) % z.n + 1].y - z.ring[i + 1].y) + z.ring[i + 1].x
           THEN 1 ELSE 0 END)) % 2 = 1
)"""

ZONES_AT_ASSETS = _ZONE_HITS + """
SELECT p.asset_id, p.latitude, p.longitude, h.zone_id
FROM points p LEFT JOIN hits h ON h.asset_id = p.asset_id AND h.latitude = p.latitude AND h.longitude = p.longitude"""

ASSET_FLIGHT_REPORT = _ZONE_HITS + """,
grid AS (SELECT DISTINCT ON (cell_x, cell_y) cell_x, cell_y, population FROM population_grid),
zl AS (SELECT asset_id, latitude, longitude, list_sort(list(DISTINCT zone_id)) AS zone_ids FROM hits GROUP BY 1, 2, 3)
SELECT p.asset_id, p.latitude, p.longitude, g.population,
       CAST(coalesce(len(zl.zone_ids), 0) AS INTEGER) AS zone_count, coalesce(zl.zone_ids, CAST([] AS BIGINT[])) AS zone_ids
FROM points p
LEFT JOIN grid g ON g.cell_x = CAST(floor(p.longitude * 100.0) AS BIGINT) AND g.cell_y = CAST(floor(p.latitude * 100.0) AS BIGINT)
LEFT JOIN zl ON zl.asset_id = p.asset_id AND zl.latitude = p.latitude AND zl.longitude = p.longitude"""
