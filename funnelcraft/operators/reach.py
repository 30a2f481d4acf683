"""How many accounts were active in any range of days, from stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcraft.operators.model import FunnelModel

#: 2 to this power registers per sketch: the standard error of a count is 0.8%.
SKETCH_BITS = 14


def active_sketches(model: FunnelModel, by: str = "acquisition_channel") -> DataFrame:
    """One sketch of the active accounts per day and segment; its size doesn't depend on their number."""
    return (model.days.where("active").groupBy("event_date", by)
            .agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("accounts")))


def active_in_ranges(sketches: DataFrame, ranges: DataFrame, by: str = "acquisition_channel") -> DataFrame:
    """Distinct accounts active in each range of ``first_day`` to ``last_day``, both included, per segment.

    An account is counted once per range, since sketches of several days merge without
    counting anyone twice. Only days that have a sketch are looked up.
    """
    day = F.explode(F.sequence("first_day", "last_day")).alias("event_date")
    return (ranges.where("first_day <= last_day").distinct().select("first_day", "last_day", day)
            .join(sketches, "event_date")
            .groupBy("first_day", "last_day", by).agg(F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("active_accounts"))
            .orderBy("last_day", "first_day", by))
