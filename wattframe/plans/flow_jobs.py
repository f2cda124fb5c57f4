"""Flow jobs over a folder of input tables (``flow_hourly``, ``flow_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.functions.sizing import spread_small_scan
from wattframe.operators import flows as FL
from wattframe.session import ensure_utc, scratch_path
from wattframe.sources.tables import read_flow_csv, read_table, write_table


def typed_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed hourly flows with their instants (exact repeats once)."""
    ensure_utc(spark)
    typed, _ = FL.type_flows(read_table(spark, folder, "flow_hourly"))
    return typed


def daily(spark: SparkSession, folder: str) -> DataFrame:
    """The daily net balance of the hourly flow file."""
    return FL.net_balance(FL.daily_totals(typed_flows(spark, folder)))


def parsed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Valid per-second flow messages in the hourly file's MWh schema."""
    ensure_utc(spark)
    valid, _ = FL.parse_flow_messages(spread_small_scan(read_table(spark, folder, "flow_messages")))
    return valid


def flow_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed hourly flows, written as a table; rows with an unreadable time go to a quarantine table."""
    return publish_flow_file(spark, read_table(spark, folder, "flow_hourly"), scratch_path(spark, "flow-file"))


def flow_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per local day: rows, each measure's sum, total imports and exports."""
    return FL.daily_totals(typed_flows(spark, folder)).drop("_reported")


def daily_net_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Per local day: imports, exports, net, reported net and their difference."""
    return daily(spark, folder)


def flow_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Every flow column summed per local day, week and month."""
    return FL.rollup(typed_flows(spark, folder))


def country_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """Each neighbour's import and export totals, shares and ranks over the whole record."""
    return FL.country_contribution(typed_flows(spark, folder))


def flow_hour_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Hours missing from the flow file and hours given by several distinct rows."""
    return FL.hour_gaps(typed_flows(spark, folder))


def seasonal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily flows per calendar month and per meteorological season."""
    return FL.seasonal_profile(daily(spark, folder))


def flow_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of daily imports, exports and net with winter."""
    return FL.winter_correlation(daily(spark, folder))


def flow_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily imports and exports with a trailing seven-day mean."""
    return FL.moving_mean(daily(spark, folder), 7)


def balance_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive net-import, net-export and balanced days."""
    return FL.balance_periods(daily(spark, folder))


def peak_days(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The top ``k`` import days and export days."""
    return FL.peak_days(daily(spark, folder), k)


def forecast_net_import(spark: SparkSession, folder: str) -> DataFrame:
    """Next week's daily net imports: linear trend plus mean weekday residual."""
    return FL.forecast_net_import(daily(spark, folder))


def net_import_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The seven-day forecast replayed from every past day, with what happened."""
    return FL.forecast_backtest(daily(spark, folder))


def parse_flow_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Valid per-second flow messages in MWh, written as a table; invalid ones go to a quarantine table."""
    return publish_flow_messages(spark, folder, scratch_path(spark, "flow-feed"))


def flow_message_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly sums of the per-second flow feed, written as a table by date."""
    return publish_hourly_flows(parsed_messages(spark, folder), scratch_path(spark, "flow-hours"))


def flow_history(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly flows of the file, and of the live feed where the file has no such hour yet, written as a table."""
    hours = FL.hourly_sums(parsed_messages(spark, folder))
    return write_table(FL.merge_sources(typed_flows(spark, folder), hours), scratch_path(spark, "flow-history"))


def publish_flow_file(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """Write typed flows to ``out/flows`` and rows with an unreadable time to ``out/quarantine``; returns the flows."""
    ensure_utc(spark)
    typed, quarantine = FL.type_flows(raw)
    write_table(quarantine, f"{out}/quarantine")
    return write_table(typed, f"{out}/flows")


def load_flow_csv(spark: SparkSession, csv_path: str, out: str) -> None:
    """Parse an hourly flow CSV file into typed and quarantine tables under ``out``."""
    publish_flow_file(spark, read_flow_csv(spark, csv_path), out)


def publish_hourly_flows(messages: DataFrame, out: str) -> DataFrame:
    """Write the hourly sums of parsed flow messages to ``out``, partitioned by date; returns them."""
    return write_table(FL.hourly_sums(messages).withColumn("date", F.to_date("hour_start")), out, partition_by="date").drop("date")


def publish_flow_messages(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write parsed flow messages, their quarantine, and hourly sums by date under ``out``; returns the messages."""
    ensure_utc(spark)
    valid, invalid = FL.parse_flow_messages(read_table(spark, folder, "flow_messages"))
    write_table(invalid, f"{out}/quarantine")
    flows = write_table(valid, f"{out}/flows")
    publish_hourly_flows(flows, f"{out}/hourly")
    return flows


def country_monthly_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each neighbour's monthly import and export totals, shares and ranks (local months)."""
    return FL.country_monthly_share(typed_flows(spark, folder))


def flow_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean flows per local hour of day and season: the intraday shape of imports and exports."""
    return FL.hourly_profile(typed_flows(spark, folder))


# --- Reference SQL (DuckDB dialect) -----------------------------------------------
# Each constant states, over the raw input tables registered as views under
# their table names (session time zone UTC), what the job of the same name
# returns.  The tests run both and compare.

TYPED_FLOWS = r"""
typed_flows AS (
  SELECT try_strptime(replace(Datetime, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z') AS ts,
         AT_CH_MWh, DE_CH_MWh, FR_CH_MWh, IT_CH_MWh, CH_AT_MWh, CH_DE_MWh, CH_FR_MWh, CH_IT_MWh, Nettoimport
  FROM (SELECT DISTINCT * FROM flow_hourly)
  WHERE regexp_full_match(Datetime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})')
),
flows AS (SELECT * FROM typed_flows WHERE ts IS NOT NULL)"""

_DAILY = TYPED_FLOWS + r""",
daily AS (
  SELECT CAST(timezone('Europe/Zurich', ts) AS DATE) AS day,
         count(*) AS hours,
         sum(AT_CH_MWh) AS AT_CH_MWh, sum(DE_CH_MWh) AS DE_CH_MWh, sum(FR_CH_MWh) AS FR_CH_MWh, sum(IT_CH_MWh) AS IT_CH_MWh,
         sum(CH_AT_MWh) AS CH_AT_MWh, sum(CH_DE_MWh) AS CH_DE_MWh, sum(CH_FR_MWh) AS CH_FR_MWh, sum(CH_IT_MWh) AS CH_IT_MWh,
         sum(CASE WHEN coalesce(AT_CH_MWh, DE_CH_MWh, FR_CH_MWh, IT_CH_MWh) IS NOT NULL
                  THEN coalesce(AT_CH_MWh, 0) + coalesce(DE_CH_MWh, 0) + coalesce(FR_CH_MWh, 0) + coalesce(IT_CH_MWh, 0) END) AS imports_mwh,
         sum(CASE WHEN coalesce(CH_AT_MWh, CH_DE_MWh, CH_FR_MWh, CH_IT_MWh) IS NOT NULL
                  THEN coalesce(CH_AT_MWh, 0) + coalesce(CH_DE_MWh, 0) + coalesce(CH_FR_MWh, 0) + coalesce(CH_IT_MWh, 0) END) AS exports_mwh,
         sum(Nettoimport) AS reported_mwh
  FROM flows GROUP BY 1
),
net AS (
  SELECT day, imports_mwh, exports_mwh, imports_mwh - exports_mwh AS net_mwh, reported_mwh,
         reported_mwh - (imports_mwh - exports_mwh) AS difference
  FROM daily
)"""

FLOW_DAILY_TOTALS = "WITH " + _DAILY + """
SELECT day, hours, AT_CH_MWh, DE_CH_MWh, FR_CH_MWh, IT_CH_MWh, CH_AT_MWh, CH_DE_MWh, CH_FR_MWh, CH_IT_MWh, imports_mwh, exports_mwh
FROM daily"""

DAILY_NET_BALANCE = "WITH " + _DAILY + """
SELECT * FROM net"""

FLOW_ROLLUP = "WITH " + TYPED_FLOWS + """,
d AS (
  SELECT CAST(timezone('Europe/Zurich', ts) AS DATE) AS day,
         sum(AT_CH_MWh) AS AT_CH_MWh, sum(DE_CH_MWh) AS DE_CH_MWh, sum(FR_CH_MWh) AS FR_CH_MWh, sum(IT_CH_MWh) AS IT_CH_MWh,
         sum(CH_AT_MWh) AS CH_AT_MWh, sum(CH_DE_MWh) AS CH_DE_MWh, sum(CH_FR_MWh) AS CH_FR_MWh, sum(CH_IT_MWh) AS CH_IT_MWh,
         sum(Nettoimport) AS Nettoimport
  FROM flows GROUP BY 1
),
g AS (
  SELECT 'day' AS grain, day AS period_start, * EXCLUDE (day) FROM d
  UNION ALL SELECT 'week', CAST(date_trunc('week', day) AS DATE), * EXCLUDE (day) FROM d
  UNION ALL SELECT 'month', CAST(date_trunc('month', day) AS DATE), * EXCLUDE (day) FROM d
)
SELECT grain, period_start,
       sum(AT_CH_MWh) AS AT_CH_MWh, sum(DE_CH_MWh) AS DE_CH_MWh, sum(FR_CH_MWh) AS FR_CH_MWh, sum(IT_CH_MWh) AS IT_CH_MWh,
       sum(CH_AT_MWh) AS CH_AT_MWh, sum(CH_DE_MWh) AS CH_DE_MWh, sum(CH_FR_MWh) AS CH_FR_MWh, sum(CH_IT_MWh) AS CH_IT_MWh,
       sum(Nettoimport) AS Nettoimport
FROM g GROUP BY 1, 2"""

COUNTRY_CONTRIBUTION = "WITH " + TYPED_FLOWS + """,
long AS (
  SELECT 'AT' AS country, 'import' AS direction, sum(AT_CH_MWh) AS total_mwh FROM flows
  UNION ALL SELECT 'DE', 'import', sum(DE_CH_MWh) FROM flows
  UNION ALL SELECT 'FR', 'import', sum(FR_CH_MWh) FROM flows
  UNION ALL SELECT 'IT', 'import', sum(IT_CH_MWh) FROM flows
  UNION ALL SELECT 'AT', 'export', sum(CH_AT_MWh) FROM flows
  UNION ALL SELECT 'DE', 'export', sum(CH_DE_MWh) FROM flows
  UNION ALL SELECT 'FR', 'export', sum(CH_FR_MWh) FROM flows
  UNION ALL SELECT 'IT', 'export', sum(CH_IT_MWh) FROM flows
)
SELECT country, direction, total_mwh,
       total_mwh / sum(total_mwh) OVER (PARTITION BY direction) AS share,
       CAST(rank() OVER (PARTITION BY direction ORDER BY total_mwh DESC) AS INTEGER) AS rank
FROM long"""

PEAK_DAYS = "WITH " + _DAILY + """,
long AS (
  SELECT 'import' AS direction, day, imports_mwh AS total_mwh FROM net WHERE imports_mwh IS NOT NULL
  UNION ALL SELECT 'export', day, exports_mwh FROM net WHERE exports_mwh IS NOT NULL
)
SELECT direction, CAST(row_number() OVER (PARTITION BY direction ORDER BY total_mwh DESC, day) AS INTEGER) AS rank, day, total_mwh
FROM long
QUALIFY rank <= 10"""

FLOW_TREND = "WITH " + _DAILY + """
SELECT day, imports_mwh, exports_mwh,
       avg(imports_mwh) OVER w AS imports_avg_7d,
       avg(exports_mwh) OVER w AS exports_avg_7d
FROM net
WINDOW w AS (ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

SEASONAL_PROFILE = "WITH " + _DAILY + """,
s AS (
  SELECT *, CAST(month(day) AS INTEGER) AS m,
         CASE WHEN month(day) IN (12, 1, 2) THEN 'winter' WHEN month(day) IN (3, 4, 5) THEN 'spring'
              WHEN month(day) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season
  FROM net
)
SELECT 'month' AS level, season, m AS month, count(*) AS days,
       avg(imports_mwh) AS mean_imports_mwh, avg(exports_mwh) AS mean_exports_mwh, avg(net_mwh) AS mean_net_mwh
FROM s GROUP BY season, m
UNION ALL
SELECT 'season', season, CAST(NULL AS INTEGER), count(*), avg(imports_mwh), avg(exports_mwh), avg(net_mwh)
FROM s GROUP BY season"""

COUNTRY_MONTHLY_SHARE = "WITH " + TYPED_FLOWS + """,
m AS (
  SELECT CAST(date_trunc('month', CAST(timezone('Europe/Zurich', ts) AS DATE)) AS DATE) AS month, * FROM flows
),
long AS (
  SELECT month, 'AT' AS country, 'import' AS direction, sum(AT_CH_MWh) AS total_mwh FROM m GROUP BY month
  UNION ALL SELECT month, 'DE', 'import', sum(DE_CH_MWh) FROM m GROUP BY month
  UNION ALL SELECT month, 'FR', 'import', sum(FR_CH_MWh) FROM m GROUP BY month
  UNION ALL SELECT month, 'IT', 'import', sum(IT_CH_MWh) FROM m GROUP BY month
  UNION ALL SELECT month, 'AT', 'export', sum(CH_AT_MWh) FROM m GROUP BY month
  UNION ALL SELECT month, 'DE', 'export', sum(CH_DE_MWh) FROM m GROUP BY month
  UNION ALL SELECT month, 'FR', 'export', sum(CH_FR_MWh) FROM m GROUP BY month
  UNION ALL SELECT month, 'IT', 'export', sum(CH_IT_MWh) FROM m GROUP BY month
)
SELECT month, country, direction, total_mwh,
       total_mwh / sum(total_mwh) OVER (PARTITION BY month, direction) AS share,
       CAST(rank() OVER (PARTITION BY month, direction ORDER BY total_mwh DESC NULLS LAST) AS INTEGER) AS rank
FROM long"""

FLOW_HOURLY_PROFILE = "WITH " + TYPED_FLOWS + """,
r AS (
  SELECT CASE WHEN month(timezone('Europe/Zurich', ts)) IN (12, 1, 2) THEN 'winter'
              WHEN month(timezone('Europe/Zurich', ts)) IN (3, 4, 5) THEN 'spring'
              WHEN month(timezone('Europe/Zurich', ts)) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season,
         CAST(hour(timezone('Europe/Zurich', ts)) AS INTEGER) AS hour,
         CASE WHEN coalesce(AT_CH_MWh, DE_CH_MWh, FR_CH_MWh, IT_CH_MWh) IS NOT NULL
              THEN coalesce(AT_CH_MWh, 0) + coalesce(DE_CH_MWh, 0) + coalesce(FR_CH_MWh, 0) + coalesce(IT_CH_MWh, 0) END AS imp,
         CASE WHEN coalesce(CH_AT_MWh, CH_DE_MWh, CH_FR_MWh, CH_IT_MWh) IS NOT NULL
              THEN coalesce(CH_AT_MWh, 0) + coalesce(CH_DE_MWh, 0) + coalesce(CH_FR_MWh, 0) + coalesce(CH_IT_MWh, 0) END AS exp
  FROM flows
)
SELECT season, hour, count(*) AS hours, avg(imp) AS mean_imports_mwh, avg(exp) AS mean_exports_mwh, avg(imp - exp) AS mean_net_mwh
FROM r GROUP BY season, hour"""

FLOW_HOUR_GAPS = "WITH " + TYPED_FLOWS + """,
c AS (SELECT ts, count(*) AS n FROM flows GROUP BY ts),
b AS (SELECT min(ts) AS lo, max(ts) AS hi FROM flows),
e AS (SELECT unnest(generate_series(date_trunc('hour', lo), hi, INTERVAL 1 HOUR)) AS ts FROM b),
issues AS (
  SELECT ts, 'missing' AS issue, CAST(0 AS BIGINT) AS rows FROM e WHERE ts NOT IN (SELECT ts FROM c)
  UNION ALL SELECT ts, 'conflicting', n FROM c WHERE n > 1
),
o AS (
  SELECT *, timezone('Europe/Zurich', ts) AS local,
         CAST((epoch(timezone('Europe/Zurich', ts)) - epoch(ts)) / 60 AS INTEGER) AS off
  FROM issues
)
SELECT ts, CAST(local AS DATE) AS day,
       strftime(local, '%Y-%m-%dT%H:%M:%S') || CASE WHEN off < 0 THEN '-' ELSE '+' END
         || lpad(CAST(abs(off) // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(abs(off) % 60 AS VARCHAR), 2, '0') AS local_time,
       issue, rows
FROM o"""

BALANCE_PERIODS = "WITH " + _DAILY + """,
s AS (
  SELECT day, CASE WHEN net_mwh > 0 THEN 'import' WHEN net_mwh < 0 THEN 'export' ELSE 'balanced' END AS state
  FROM net WHERE net_mwh IS NOT NULL
),
g AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY state ORDER BY day) AS INTEGER) AS island FROM s)
SELECT state, min(day) AS start_day, max(day) AS end_day, CAST(count(*) AS INTEGER) AS days FROM g GROUP BY state, island"""

FLOW_CORRELATION = "WITH " + _DAILY + """,
w AS (SELECT *, CASE WHEN month(day) IN (12, 1, 2) THEN 1.0 ELSE 0.0 END AS winter FROM net),
long AS (
  SELECT 'imports_mwh' AS measure, imports_mwh AS x, winter FROM w
  UNION ALL SELECT 'exports_mwh', exports_mwh, winter FROM w
  UNION ALL SELECT 'net_mwh', net_mwh, winter FROM w
),
st AS (
  SELECT measure, count(*) AS days, covar_pop(x, winter) AS cv, stddev_pop(x) AS sx, stddev_pop(winter) AS sw
  FROM long WHERE x IS NOT NULL GROUP BY measure
)
SELECT 'winter' AS factor, measure, days, CASE WHEN sx > 0 AND sw > 0 THEN cv / (sx * sw) END AS correlation FROM st"""

_FORECAST = """,
train AS (SELECT day, net_mwh FROM net WHERE net_mwh IS NOT NULL),
fan AS (
  SELECT o.origin, t.day, t.net_mwh, CAST(t.day - (o.origin - 27) AS DOUBLE) AS x
  FROM origins o JOIN train t ON t.day BETWEEN o.origin - 27 AND o.origin
),
fit AS (
  SELECT origin, coalesce(regr_slope(net_mwh, x), 0) AS b,
         avg(net_mwh) - coalesce(regr_slope(net_mwh, x), 0) * avg(x) AS a
  FROM fan GROUP BY origin HAVING count(*) >= {min_days}
),
resid AS (
  SELECT f.origin, dayofweek(f.day) AS dow, avg(f.net_mwh - (fit.a + fit.b * f.x)) AS r
  FROM fan f JOIN fit ON fit.origin = f.origin GROUP BY 1, 2
),
steps AS (SELECT fit.origin, h, fit.origin + CAST(h AS INTEGER) AS day, fit.a + fit.b * (27 + h) AS base FROM fit, range(1, 8) t(h)),
fc AS (
  SELECT s.origin, s.day, CAST(s.h AS INTEGER) AS horizon, s.base + coalesce(r.r, 0) AS forecast_mwh
  FROM steps s LEFT JOIN resid r ON r.origin = s.origin AND r.dow = dayofweek(s.day)
)"""

FORECAST_NET_IMPORT = "WITH " + _DAILY + """,
origins AS (SELECT max(day) AS origin FROM net WHERE net_mwh IS NOT NULL)""" + _FORECAST.replace("{min_days}", "1") + """
SELECT day, horizon, forecast_mwh FROM fc"""

NET_IMPORT_FORECAST_BACKTEST = "WITH " + _DAILY + """,
origins AS (SELECT DISTINCT day AS origin FROM net)""" + _FORECAST.replace("{min_days}", "14") + """
SELECT fc.origin, fc.day, fc.horizon, fc.forecast_mwh, n.net_mwh AS actual_mwh, fc.forecast_mwh - n.net_mwh AS error
FROM fc LEFT JOIN net n ON n.day = fc.day"""

FLOW_CSV_LOAD = "WITH " + TYPED_FLOWS + """
SELECT ts, AT_CH_MWh, DE_CH_MWh, FR_CH_MWh, IT_CH_MWh, CH_AT_MWh, CH_DE_MWh, CH_FR_MWh, CH_IT_MWh, Nettoimport FROM flows"""
