"""Buyer propensity: a logistic regression over members' tracked behaviour.

Features are per-member aggregates of the tracked events (events per feed, active
days, contacts, recency) plus the member's level and referral status; they are
computed with one grouped aggregate, so the training table has one row per member
however many events a member has. Training uses only labelled members whose user id
ends in 0 to 6; the model scores every current member.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.functions.calendar import local_day
from eventmill.operators import routing
from eventmill.operators.rules import BUILTIN_RULES, CONTACT_CHAT_CLICK, CONTACT_PHONE_CLICK
from eventmill.plans.members import latest_members
from eventmill.sources.tables import read_table, read_track_log_dir

TRAIN_SUFFIXES = ("0", "1", "2", "3", "4", "5", "6")


def member_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per current member with numeric behaviour features and the level."""
    tracked = routing.route_all_events(read_track_log_dir(spark, base_dir))
    contact = F.col("event").isin(CONTACT_PHONE_CLICK.event, CONTACT_CHAT_CLICK.event)
    per_feed = [F.count_if(F.col("event") == rule.event).alias(f"n_{rule.feed}") for rule in BUILTIN_RULES]
    activity = tracked.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(contact).alias("n_contacts"),
        F.count_distinct(local_day("event_ts")).alias("n_days"),
        ((F.max("event_ts").cast("double") - F.min("event_ts")) / F.lit(86_400_000.0)).alias("span_days"),
        *per_feed,
    )
    members = latest_members(spark, base_dir).select(
        "user_id", "level", F.col("inviter_id").isNotNull().cast("double").alias("invited")
    )
    feats = members.join(activity, "user_id", "left").fillna(0)
    numeric = [c for c in feats.columns if c.startswith("n_")] + ["span_days"]
    # Shares of each kind of event: what a member does matters more than how much.
    shares = [
        (F.col(c) / F.greatest(F.col("n_events"), F.lit(1))).alias(f"share_{c[2:]}")
        for c in numeric
        if c not in ("n_events", "n_days", "span_days")
    ]
    return feats.select(
        "user_id",
        "level",
        "invited",
        *[F.log1p(F.col(c).cast("double")).alias(c) for c in numeric],
        *shares,
    )


# Purchase intent shows in contacts with sales and in listing detail views, as counts
# and as shares of a member's activity. Cross-validated on training users, larger sets of
# features score no better than by chance.
MODEL_FEATURES = (
    "n_contacts",
    "n_lxPhoneClick",
    "n_lxCustomerClick",
    "n_lpDetailPageView",
    "share_contacts",
    "share_lpDetailPageView",
    "share_lxPhoneClick",
    "share_lxCustomerClick",
)


def buyer_propensity_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """``user_id, score``: probability of buying for every current member."""
    feats = member_features(spark, base_dir)
    labels = read_table(spark, base_dir, "buyer_labels").select(
        "user_id", F.col("bought").cast("double").alias("label")
    )
    train = feats.join(labels, "user_id").where(
        F.substring(F.col("user_id"), -1, 1).isin(*TRAIN_SUFFIXES)
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(MODEL_FEATURES), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(feats)
    return scored.select("user_id", vector_to_array("probability")[1].alias("score"))
