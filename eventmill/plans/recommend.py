"""Listings to suggest to each member next, learned from which listings users view one after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmill.operators.joins import salted_left_join
from eventmill.operators.sequences import numbered, with_neighbours
from eventmill.plans.listings import listing_views
from eventmill.plans.members import latest_members
from eventmill.session import stored
from eventmill.sources.tables import read_table

#: 2020-03-18 in UTC+8.
DEFAULT_UNTIL_TS = 1_584_460_800_000
SUGGESTIONS = 10
#: Similar listings kept for each listing.
SIMILAR = 20
#: As many views as a listing needs before its own successors count as much as what is popular.
PRIOR = 50


def similar_listings(views: DataFrame, similar: int = SIMILAR) -> DataFrame:
    """For each listing of ``views`` the ``similar`` ones that most users view right before or after it.

    ``views`` has user_id, event_ts and building_id. Returns one row for each listing: ``building_id``
    and ``similar``, an array of (``building_id``, ``users``). Each user counts once for a pair, and
    pairs that a single user makes are left out.
    """
    moves = with_neighbours(views, "user_id", ["event_ts", "building_id"], []).where("next_building_id != building_id")
    after = moves.select("user_id", "building_id", F.col("next_building_id").alias("other"))
    pairs = after.union(after.select("user_id", "other", "building_id")).distinct()
    counts = pairs.groupBy("building_id", "other").agg(F.count("*").alias("users")).where("users > 1")
    best = Window.partitionBy("building_id").orderBy(F.desc("users"), "other")
    top = counts.withColumn("place", F.row_number().over(best)).where(F.col("place") <= similar)
    return top.groupBy("building_id").agg(F.collect_list(F.struct(F.col("other").alias("building_id"), "users")).alias("similar"))


def suggest_listings(views: DataFrame, members: DataFrame, listings: DataFrame, suggestions: int = SUGGESTIONS) -> DataFrame:
    """The ``suggestions`` best new listings for each member: ``user_id, rank, building_id``.

    ``views`` has user_id, event_ts and building_id, ``members`` user_id and ``listings`` building_id,
    the last two without repeats. A listing's score for a member is the chance that it follows one of the listings
    that the member has viewed, summed over them. A listing with few viewers says little about that, so
    its counts are smoothed by what is popular with all users. Members without views get what is popular.
    Listings that a member has viewed are left out. Fewer rows come only if fewer others exist.
    """
    views = views.join(listings.select("building_id"), "building_id", "left_semi").select("user_id", "event_ts", "building_id")
    views = stored(views, "listing-views")
    seen = stored(views.select("user_id", "building_id").distinct(), "seen-listings")
    viewers = seen.groupBy("building_id").agg(F.count("*").alias("viewers"))
    ranked = listings.select("building_id").join(viewers, "building_id", "left").fillna(0, ["viewers"])
    ranked = stored(numbered(ranked, [F.desc("viewers"), F.asc("building_id")], "place"), "ranked-listings")
    total = F.lit(float(seen.count() or 1))

    # What a member has viewed, with the weight that each view leaves to popularity.
    own = stored(seen.join(members.select("user_id"), "user_id", "left_semi"), "members-listings")
    known = viewers.join(similar_listings(views), "building_id", "left")
    own_known = salted_left_join(own, known, "building_id", ["user_id"]).withColumn("weight", 1 / (F.col("viewers") + PRIOR))
    followed = own_known.select("user_id", "weight", F.explode("similar").alias("next"))
    followed = followed.groupBy("user_id", F.col("next.building_id").alias("building_id")).agg(
        F.sum(F.col("weight") * F.col("next.users")).alias("score")
    )
    tastes = own_known.groupBy("user_id").agg(F.count("*").alias("seen"), F.sum(F.col("weight") * PRIOR).alias("open"))
    tastes = members.select("user_id").join(tastes, "user_id", "left").fillna({"seen": 0, "open": 1.0})

    # As many popular listings as leave enough new ones.
    places = tastes.select("user_id", F.explode(F.sequence(F.lit(1).cast("long"), F.col("seen") + suggestions)).alias("place"))
    popular = salted_left_join(places, ranked.select("place", "building_id"), "place", ["user_id"]).where("building_id is not null")
    offered = popular.select("user_id", "building_id", F.lit(0.0).alias("score")).union(followed)
    offered = offered.groupBy("user_id", "building_id").agg(F.sum("score").alias("score"))
    offered = offered.join(own, ["user_id", "building_id"], "left_anti").join(tastes.select("user_id", "open"), "user_id")
    scored = salted_left_join(offered, ranked.select("building_id", "viewers"), "building_id", ["user_id"])
    # Rounded, so that the order of additions can't change the result.
    score = F.round(F.col("score") + F.col("open") * F.col("viewers") / total, 9)
    best = Window.partitionBy("user_id").orderBy(score.desc(), F.desc("viewers"), "building_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= suggestions).select("user_id", "rank", "building_id")


def recommend_listings(spark: SparkSession, base_dir: str, until_ts: int = DEFAULT_UNTIL_TS) -> DataFrame:
    """Ten new listings for each current member, from all users' listing views before ``until_ts``."""
    views = listing_views(spark, base_dir).where(F.col("event_ts") < until_ts)
    return suggest_listings(views, latest_members(spark, base_dir), read_table(spark, base_dir, "listings"))
