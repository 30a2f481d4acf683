"""Table preparation: reproducible categories, propensity scores and dense renumbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelcraft.functions.joins import bounded_broadcast
from funnelcraft.operators.model import latest_rows

_TWO_53 = float(2 ** 53)


def uniform_from_key(key: Column, seed: int) -> Column:
    """A reproducible value in [0, 1) from a hash of ``(seed, key)``.

    It depends on nothing but the seed and the key, so partitioning, row
    order and other rows cannot change it (unlike ``rand``).
    """
    h = F.xxhash64(F.lit(seed), key)
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(_TWO_53)


def assign_weighted(df: DataFrame, key: str, weights: dict[str, float], seed: int = 42) -> DataFrame:
    """One row per distinct non-null ``key`` with a category drawn from unnormalised ``weights``."""
    if not weights or any(w <= 0 for w in weights.values()):
        raise ValueError("weights must be positive")
    total = float(sum(weights.values()))
    u = uniform_from_key(F.col(key), seed) * F.lit(total)
    cum = 0.0
    choice = None
    items = list(weights.items())
    for name, w in items[:-1]:
        cum += w
        choice = (F.when(u < F.lit(cum), F.lit(name)) if choice is None
                  else choice.when(u < F.lit(cum), F.lit(name)))
    last = F.lit(items[-1][0])
    choice = last if choice is None else choice.otherwise(last)
    return (df.filter(F.col(key).isNotNull()).select(key).distinct()
            .select(key, choice.alias("category")))


def score_propensity(users: DataFrame, factors: DataFrame, outcome: str = "conversion", base: float = 0.2,
                     lo: float = 0.02, hi: float = 0.98, max_factor_rows: int = 100000) -> DataFrame:
    """Base rate times the factors of each account's attribute values, clamped to ``[lo, hi]``.

    Accounts are the latest export per user id. A factor applies when the
    account's column named by its dimension equals its value exactly. The
    factor table is a fixed-size scenario input; it is broadcast only after
    its size is checked.
    """
    acc = latest_rows(users)
    dims = [c for c in acc.columns if c not in ("user_id", "exported_at")]
    pairs = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
                                for d in dims])).alias("p")
    long = acc.select("user_id", pairs).select("user_id", "p.dimension", "p.value")
    fac = bounded_broadcast(factors.filter(F.col("outcome") == outcome)
                            .select("dimension", "value", "factor").distinct(), max_factor_rows)
    scored = (long.join(fac, ["dimension", "value"], "left")
              .groupBy("user_id").agg(F.product(F.coalesce(F.col("factor"), F.lit(1.0))).alias("m")))
    p = F.least(F.lit(hi), F.greatest(F.lit(lo), F.lit(base) * F.col("m")))
    return scored.select("user_id", F.lit(outcome).alias("outcome"), p.alias("propensity"))


def dense_sequence(spark: SparkSession, df: DataFrame, order: list[Column], name: str = "new_id",
                   partitions: int | None = None) -> DataFrame:
    """Number rows 1..N in the global order ``order``, without a single-partition window.

    Rows are range-partitioned on the full sort key and sorted within each
    partition; ``monotonically_increasing_id`` then gives each row its index
    within its partition. Per-partition counts (one row per partition) are
    summed into offsets and broadcast. The partitioned rows are checkpointed
    to the shared folder first, so indexes and counts come from one copy even
    if an executor is lost and tasks rerun. Without ``partitions`` there are
    ``spark.sql.shuffle.partitions``, of which Spark joins small neighbours.
    """
    from funnelcraft.sources.tables import shared_dir
    shared_dir(spark)
    by = [partitions, *order] if partitions else order
    staged = (df.repartitionByRange(*by).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    counts = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    return (staged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + local + F.lit(1)).cast("bigint"))
            .drop("_pid", "_mid", "_off"))


def resequence_events(spark: SparkSession, events: DataFrame) -> DataFrame:
    """Dense new ids by event time (NULL last), account (NULL last), old id and receipt time."""
    order = [F.col("event_timestamp").asc_nulls_last(), F.col("user_id").asc_nulls_last(),
             F.col("event_id").asc_nulls_last(), F.col("received_at").asc_nulls_last()]
    seq = dense_sequence(spark, events.select("event_id", "user_id", "event_timestamp", "received_at"), order)
    return seq.select("new_id", F.col("event_id").alias("old_event_id"), "event_timestamp", "user_id")


def resequence_users(spark: SparkSession, users: DataFrame) -> DataFrame:
    """Dense new ids for accounts (latest export per id) by signup day (NULL last), then old id."""
    acc = latest_rows(users).select("user_id", "signup_date")
    order = [F.col("signup_date").asc_nulls_last(), F.col("user_id").asc()]
    seq = dense_sequence(spark, acc, order)
    return seq.select("new_id", F.col("user_id").alias("old_user_id"), "signup_date")


def censor_events(events: DataFrame, as_of) -> DataFrame:
    """Events dated on or before ``as_of``; later ones are dropped, undated ones kept."""
    return events.filter(F.col("event_timestamp").isNull() | (F.to_date("event_timestamp") <= F.lit(as_of)))
