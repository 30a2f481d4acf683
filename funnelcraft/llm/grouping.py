"""Bring rows with equal keys together in bounded pieces, for work on pairs within a key."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcraft.llm.staging import stage


def common_keys(rows: DataFrame, key: str, member: str, most: int, every: int) -> DataFrame:
    """Keys with about ``most`` rows or more and their number of tiles, for :func:`meet_in_tiles`.

    Counts only members whose hash is divisible by ``every``. A count that is off by chance
    makes groups somewhat larger or smaller, but no pair is lost. The result is written, so
    Spark knows its size when it chooses the join.
    """
    counted = rows.where(F.pmod(F.xxhash64(F.lit(every), member), F.lit(every)) == 0).groupBy(key).count()
    return stage(counted.where(F.col("count") * every > most).select(key, F.ceil(F.col("count") * every / most).cast("int").alias("_tiles")), "common")


def meet_in_tiles(rows: DataFrame, key: str, member: str, most: int, large: DataFrame | None = None) -> DataFrame:
    """Deal rows out so that every pair of rows with equal ``key`` meets in some group.

    A key with more than ``most`` rows is cut into tiles by a hash of ``member``;
    one group holds the rows of one or two tiles, so no group has many more than
    ``2 * most`` rows, however common its key. Replaces ``key`` by the group's own
    key and adds ``tile`` and ``crossed``: in a crossed group only pairs of rows
    from different tiles are new. ``large`` holds the common keys if they are known already.
    """
    if large is None:
        large = (rows.groupBy(key).count().where(F.col("count") > most)
                 .select(key, F.ceil(F.col("count") / most).cast("int").alias("_tiles")))
    tiles = F.coalesce("_tiles", F.lit(1))
    dealt = (rows.join(large, key, "left")
             .withColumn("tile", F.when(tiles > 1, F.pmod(F.xxhash64(member), tiles)).otherwise(0).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), tiles - 1))))
    grouped = F.when(tiles > 1, F.xxhash64(key, F.least("tile", "_other"), F.greatest("tile", "_other")))
    return (dealt.withColumn("crossed", F.col("tile") != F.col("_other"))
            .withColumn(key, F.coalesce(grouped, F.col(key)))
            .drop("_tiles", "_other"))


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """From batches sorted by a long ``key``, tables that hold whole groups, with their keys."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        keys = table[key].to_numpy()
        cut = len(keys) - int(np.argmax(keys[::-1] != keys[-1])) if keys[0] != keys[-1] else 0
        if held and held[-1][key][0].as_py() != keys[0]:
            done = pa.concat_tables(held).combine_chunks()
            yield done, done[key].to_numpy()
            held = []
        if cut:
            done = pa.concat_tables([*held, table.slice(0, cut)]).combine_chunks()
            yield done, done[key].to_numpy()
            held = []
        held.append(table.slice(cut))
    if held:
        done = pa.concat_tables(held).combine_chunks()
        yield done, done[key].to_numpy()


def bounds(keys: np.ndarray) -> np.ndarray:
    """Where each group of equal neighbours begins, and the end of the last."""
    return np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))
