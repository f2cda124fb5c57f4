"""Energy-community membership: cleaned directory, overlaps and zip-code counts.

A user is the member key trimmed and lower-cased.  Overlaps reduce the data
to one membership set per user, then to one row per distinct set (at most
2^communities rows), so the pair arithmetic never touches raw rows and never
pairs users with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattframe.functions.json_values import trim_space


def user_of(user_key: Column) -> Column:
    return F.lower(trim_space(user_key))


def clean_zip(zip_code: Column) -> Column:
    z = trim_space(zip_code)
    return F.when(z != F.lit(""), z)


def memberships(members: DataFrame) -> DataFrame:
    """Distinct (community, user) pairs."""
    return members.select("community", user_of(F.col("user_key")).alias("user")).distinct()


def member_directory(members: DataFrame) -> DataFrame:
    """One row per community and user: input rows and the ascending distinct zip codes."""
    return members.groupBy("community", user_of(F.col("user_key")).alias("user")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set(clean_zip(F.col("zip")))).alias("zips"),
    )


def unified_directory(members: DataFrame) -> DataFrame:
    """One row per user of any community: the communities, all zip codes given, and whether these differ."""
    merged = members.groupBy(user_of(F.col("user_key")).alias("user")).agg(
        F.array_sort(F.collect_set("community")).alias("communities"),
        F.array_sort(F.collect_set(clean_zip(F.col("zip")))).alias("zips"),
    )
    return merged.withColumn("zip_conflict", F.size("zips") > 1)


def _membership_sets(members: DataFrame) -> DataFrame:
    """Users per distinct membership set: ``communities array<string>, users bigint``.

    One shuffle by user; ``collect_set`` removes repeated memberships as it
    combines, map-side first.
    """
    per_user = members.groupBy(user_of(F.col("user_key")).alias("user")).agg(
        F.array_sort(F.collect_set("community")).alias("communities")
    )
    return per_user.groupBy("communities").agg(F.count(F.lit(1)).alias("users"))


def total_overlap(members: DataFrame) -> DataFrame:
    """Users in every community, all users, and the percentage.

    The number of communities is counted first; the rest is one aggregation
    over the distinct membership sets.
    """
    everyone = members.agg(F.count_distinct("community")).first()[0]
    return _membership_sets(members).agg(
        F.lit(everyone).alias("communities"),
        F.sum(F.when(F.size("communities") == everyone, F.col("users")).otherwise(F.lit(0))).alias("_all"),
        F.sum("users").alias("users_total"),
    ).select(
        F.coalesce(F.col("communities"), F.lit(0)).cast("long").alias("communities"),
        F.coalesce(F.col("_all"), F.lit(0)).cast("long").alias("users_in_all"),
        F.coalesce(F.col("users_total"), F.lit(0)).cast("long").alias("users_total"),
        F.try_divide(F.lit(100.0) * F.col("_all"), F.col("users_total")).alias("percent"),
    )


def _pairs_of(arr: Column) -> Column:
    """All (a, b) with a < b from a sorted array."""
    return F.flatten(F.transform(arr, lambda a: F.transform(F.filter(arr, lambda b: b > a), lambda b: F.struct(a.alias("community_a"), b.alias("community_b")))))


def pairwise_overlap(members: DataFrame) -> DataFrame:
    """Shared and union users for every pair of communities, including pairs with none shared."""
    sets = _membership_sets(members)
    shared = sets.select(F.explode(_pairs_of(F.col("communities"))).alias("p"), "users").groupBy(
        "p.community_a", "p.community_b"
    ).agg(F.sum("users").alias("shared_users"))
    sizes = sets.select(F.explode("communities").alias("community"), "users").groupBy("community").agg(F.sum("users").alias("n"))
    all_pairs = sizes.agg(F.array_sort(F.collect_list("community")).alias("cs")).select(F.explode(_pairs_of(F.col("cs"))).alias("p")).select("p.*")
    size_a = sizes.select(F.col("community").alias("community_a"), F.col("n").alias("n_a"))
    size_b = sizes.select(F.col("community").alias("community_b"), F.col("n").alias("n_b"))
    joined = all_pairs.join(shared, ["community_a", "community_b"], "left").join(size_a, "community_a").join(size_b, "community_b")
    s = F.coalesce(F.col("shared_users"), F.lit(0)).cast("long")
    union = (F.col("n_a") + F.col("n_b") - s).cast("long")
    return joined.select("community_a", "community_b", s.alias("shared_users"), union.alias("union_users"),
                         F.try_divide(F.lit(100.0) * s, union).alias("percent"))


def top_zip_codes(members: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` zip codes with most distinct users; ties broken by zip text."""
    pairs = members.select(clean_zip(F.col("zip")).alias("zip"), user_of(F.col("user_key")).alias("user")).where(
        F.col("zip").isNotNull()
    ).distinct()
    counts = pairs.groupBy("zip").agg(F.count(F.lit(1)).alias("users"))
    top = counts.orderBy(F.col("users").desc(), F.col("zip").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("users").desc(), F.col("zip").asc())).cast("int")
    return top.select(rank.alias("rank"), "zip", "users")
