"""Community membership jobs over a folder of input tables (``community_members``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattframe.operators import members as MB
from wattframe.session import scratch_path
from wattframe.sources.tables import read_table, write_table


def _members(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "community_members")


def member_directory(spark: SparkSession, folder: str) -> DataFrame:
    """One row per community and user with the user's zip codes, written as a table."""
    return publish_member_directory(spark, folder, scratch_path(spark, "member-directory"))


def unified_user_directory(spark: SparkSession, folder: str) -> DataFrame:
    """One identity per user over all communities, with conflicting zip codes flagged, written as a table."""
    return write_table(MB.unified_directory(_members(spark, folder)), scratch_path(spark, "users"))


def total_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Users in every community and their percentage of all users."""
    return MB.total_overlap(_members(spark, folder))


def pairwise_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Shared and union users for every pair of communities."""
    return MB.pairwise_overlap(_members(spark, folder))


def top_zip_codes(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` zip codes with most users."""
    return MB.top_zip_codes(_members(spark, folder), k)


def publish_member_directory(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the cleaned membership table to ``out``; returns it."""
    return write_table(MB.member_directory(_members(spark, folder)), out)


# --- Reference SQL (DuckDB dialect) -----------------------------------------------
# Each constant states, over the raw input tables registered as views under
# their table names (session time zone UTC), what the job of the same name
# returns.  The tests run both and compare.

_MEMBERS = """
m AS (SELECT DISTINCT community, lower(trim(user_key)) AS u FROM community_members)"""

MEMBER_DIRECTORY = """
WITH r AS (SELECT community, lower(trim(user_key)) AS u, NULLIF(trim(zip), '') AS z FROM community_members)
SELECT community, u AS "user", count(*) AS rows,
       coalesce(list_sort(list_distinct(list(z) FILTER (WHERE z IS NOT NULL))), []) AS zips
FROM r GROUP BY 1, 2"""

UNIFIED_USER_DIRECTORY = """
WITH r AS (SELECT community, lower(trim(user_key)) AS u, NULLIF(trim(zip), '') AS z FROM community_members),
d AS (
  SELECT u AS "user", list_sort(list_distinct(list(community))) AS communities,
         coalesce(list_sort(list_distinct(list(z) FILTER (WHERE z IS NOT NULL))), []) AS zips
  FROM r GROUP BY 1
)
SELECT *, len(zips) > 1 AS zip_conflict FROM d"""

TOTAL_OVERLAP = "WITH " + _MEMBERS + """,
c AS (SELECT count(DISTINCT community) AS n FROM m),
pu AS (SELECT u, count(*) AS k FROM m GROUP BY u)
SELECT c.n AS communities,
       count(*) FILTER (WHERE pu.k = c.n) AS users_in_all,
       count(*) AS users_total,
       100.0 * count(*) FILTER (WHERE pu.k = c.n) / count(*) AS percent
FROM pu CROSS JOIN c GROUP BY c.n"""

PAIRWISE_OVERLAP = "WITH " + _MEMBERS + """,
cs AS (SELECT community, count(*) AS n FROM m GROUP BY 1),
sh AS (
  SELECT x.community AS a, y.community AS b, count(*) AS s
  FROM m x JOIN m y ON x.u = y.u AND x.community < y.community GROUP BY 1, 2
)
SELECT ca.community AS community_a, cb.community AS community_b,
       coalesce(sh.s, 0) AS shared_users,
       ca.n + cb.n - coalesce(sh.s, 0) AS union_users,
       100.0 * coalesce(sh.s, 0) / (ca.n + cb.n - coalesce(sh.s, 0)) AS percent
FROM cs ca JOIN cs cb ON ca.community < cb.community
LEFT JOIN sh ON sh.a = ca.community AND sh.b = cb.community"""

TOP_ZIP_CODES = """
WITH z AS (
  SELECT DISTINCT NULLIF(trim(zip), '') AS zip, lower(trim(user_key)) AS u FROM community_members
  WHERE NULLIF(trim(zip), '') IS NOT NULL
),
c AS (SELECT zip, count(*) AS users FROM z GROUP BY zip)
SELECT CAST(row_number() OVER (ORDER BY users DESC, zip) AS INTEGER) AS rank, zip, users
FROM c QUALIFY rank <= 10"""
