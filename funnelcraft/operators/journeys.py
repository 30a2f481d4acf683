"""What accounts do after each action."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelcraft.functions.rounding import exact_rate
from funnelcraft.functions.timeline import with_neighbours
from funnelcraft.operators.merge import upsert_latest
from funnelcraft.operators.model import usable_events
from funnelcraft.spec import DEFAULT_SPEC, FunnelSpec


def next_actions(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """How often each event follows each other directly, and in how many accounts; NULL follows an account's last.

    ``share`` is the part of all events of that name. Of events with the same id the copy
    received last counts. Pairs are counted per account first, so a very active account
    adds a handful of rows.
    """
    latest = usable_events(upsert_latest(None, events, "event_id", "received_at"), spec).select("user_id", "event_timestamp", "event_id", "event_name")
    pairs = (with_neighbours(latest, "user_id", "event_timestamp", ("event_id",), after={"next_event": F.col("event_name")})
             .groupBy("user_id", "event_name", "next_event").agg(F.count("*").alias("times"))
             .groupBy("event_name", "next_event").agg(F.sum("times").alias("times"), F.count("*").alias("accounts")))
    return (pairs.withColumn("share", exact_rate(F.col("times"), F.sum("times").over(Window.partitionBy("event_name"))))
            .orderBy("event_name", F.desc("times"), "next_event"))
