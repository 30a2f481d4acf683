"""Shuffle all rows of a table into shards of exact size."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelcraft.llm.staging import stage

#: Rows are dealt out in blocks of two to this power, and ordered within a shard in bins of about ``BIN`` rows.
BLOCK_BITS = 16
BIN = 1 << 14


def _drawn(rng: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """How many of ``taken`` rows are good ones, if taken at random from ``good`` and ``bad`` (hypergeometric).

    Works for any counts. Outcomes further than 12 standard deviations from the most
    likely one are left out; all together they have a chance below 1e-30.
    """
    total = good + bad
    if not total or not taken:
        return 0
    likely = (taken + 1) * (good + 1) // (total + 2)
    reach = 12 + int(12 * np.sqrt(taken * (good / total) * (bad / total)))
    low, high = max(0, taken - bad, likely - reach), min(good, taken, likely + reach)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log((good - k) * (taken - k)) - np.log((k + 1) * (bad - taken + k + 1))
    logs = np.concatenate(([0.0], np.cumsum(steps)))
    chance = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(chance, rng.random() * chance[-1], "right"))


@lru_cache(maxsize=1 << 14)
def _first_half(seed: int, low: int, high: int, rows: int, counts: tuple[int, ...]) -> tuple[int, ...]:
    """``counts`` rows go from blocks ``low`` to ``high`` to each shard: how many of them from the first half, which has ``rows``."""
    rng, rest, out = np.random.default_rng((seed, low, high)), sum(counts), []
    for n in counts:
        rest -= n
        out.append(_drawn(rng, n, rest, rows))
        rows -= out[-1]
    return tuple(out)


def rows_to_shards(edges: np.ndarray, block: int, sizes: tuple[int, ...], seed: int) -> tuple[int, ...]:
    """One row of the communication matrix: how many rows of ``block`` each shard takes.

    ``edges[b]`` is the number of rows before block b. The matrix has the chances that a
    uniform shuffle gives it; its rows add up to the blocks and its columns to ``sizes``.
    It is halved again and again until one block is left, each time by draws that depend
    on the seed and the half only, so every task finds the same matrix without storing it.
    """
    low, high = 0, len(edges) - 1
    while high - low > 1:
        half = (low + high) // 2
        first = _first_half(seed, low, high, int(edges[half] - edges[low]), sizes)
        if block < half:
            high, sizes = half, first
        else:
            low, sizes = half, tuple(a - b for a, b in zip(sizes, first, strict=True))
    return sizes


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """``rows`` in a uniformly random order, cut into ``shards`` parts whose sizes differ by one at most.

    Adds ``shard`` (from 0) and ``slot`` (the place within it, gapless from 0); columns that
    have these names already are replaced. Every row is placed once: repeated rows and
    nulls are rows like any others, and a shard may be empty if there are fewer rows than shards.

    The table is written once, so that a row keeps its number when tasks run again. Counts
    of rows per block of 65,536 reach the driver. Each block draws how many rows it sends
    to each shard and deals them out in random order; then each shard orders what it got
    at random, in bins, so that a shard may be larger than any one task could hold.
    """
    rows = stage(rows.drop(shard, slot).withColumn("__row", F.monotonically_increasing_id()), "shard-rows")
    blocks = rows.groupBy(F.shiftright("__row", BLOCK_BITS).alias("block")).count().toPandas().sort_values("block")
    keys, edges = blocks["block"].to_numpy(np.int64), np.concatenate(([0], np.cumsum(blocks["count"].to_numpy(np.int64))))
    total = int(edges[-1])
    sizes = tuple((total + k) // shards for k in range(shards))
    shared = rows.sparkSession.sparkContext.broadcast((keys, edges))

    @F.pandas_udf("int")
    def dealt(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        (keys, edges), known, labels = shared.value, -1, np.zeros(0, np.int32)
        for batch in batches:
            row = batch.to_numpy(np.int64)
            block = np.searchsorted(keys, row >> BLOCK_BITS)
            out = np.empty(len(row), np.int32)
            for b in np.unique(block):
                if b != known:
                    counts = rows_to_shards(edges, int(b), sizes, seed)
                    known, labels = b, np.random.default_rng((seed, int(b), 1)).permutation(np.repeat(np.arange(shards, dtype=np.int32), counts))
                here = block == b
                out[here] = labels[row[here] & ((1 << BLOCK_BITS) - 1)]
            yield pd.Series(out)

    bins = 1 + total // shards // BIN
    dealt_rows = (rows.withColumn(shard, dealt("__row")).withColumn("__draw", F.xxhash64("__row", F.lit(seed)))
                  .withColumn("__bin", F.pmod("__draw", F.lit(bins))))
    earlier = Window.partitionBy(shard).orderBy("__bin").rowsBetween(Window.unboundedPreceding, -1)
    before = (dealt_rows.groupBy(shard, "__bin").count()
              .select(shard, "__bin", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__before")))
    within = Window.partitionBy(shard, "__bin").orderBy("__draw", "__row")
    return (dealt_rows.join(before, [shard, "__bin"])
            .withColumn(slot, F.col("__before") + F.row_number().over(within) - 1)
            .select(*[c for c in rows.columns if c != "__row"], shard, slot))
