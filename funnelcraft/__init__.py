"""funnelcraft: product analytics on Spark.

From a table of accounts and a table of in-app events the library builds one
row of milestone flags per account and derives headline KPIs, a funnel,
cohort retention, segment breakdowns, a leaderboard, monthly trends, data
quality checks, derived comparisons, exports and a check that figures quoted
in written briefs come from the metrics they cite.

Every operator is a function from DataFrames to a DataFrame built from Spark's
own expressions, so the same code runs on a laptop or on a cluster.
"""

from funnelcraft.spec import DEFAULT_SPEC, FunnelSpec

__all__ = ["DEFAULT_SPEC", "FunnelSpec"]
