"""How document filters interact: what each removes, in every order in which they could be applied."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Columns of the audit that hold counts.
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def count_failures(rows: DataFrame, fails: dict[str, Column], part: Column, row_id: str, digest: str, marks: dict[str, Column]) -> DataFrame:
    """Count rows by the set of filters that they fail: ``(part, failed, rows, *marks)``.

    ``fails`` holds one condition per filter, none of which may depend on ``row_id``; null
    counts as passed. One more filter, the last bit of ``failed``, is failed by a row whose
    ``digest`` (of its text) a row with a smaller id has too. ``marks`` are conditions whose rows are counted as well.

    Copies are counted per part before they meet, so a text that a third of all rows have
    costs no more than any other, and no text is shuffled. Null digests are equal; a null
    id is smaller than any other. Rows that share the smallest id of their text all pass
    the last filter. An empty table gives no counts.
    """
    bits = [F.when(condition, 1 << k).otherwise(0) for k, condition in enumerate(fails.values())]
    kinds = ["__digest", "__part", "__failed", *(f"__{m}" for m in marks)]
    narrow = rows.select(F.col(digest).alias("__digest"), part.alias("__part"), sum(bits[1:], bits[0]).alias("__failed"),
                         *[F.coalesce(c, F.lit(False)).alias(f"__{m}") for m, c in marks.items()], F.col(row_id).alias("__id"))
    alike = (narrow.groupBy(*kinds, "__id").count().groupBy(*kinds)
             .agg(F.sum("count").alias("__rows"), F.min(F.struct("__id", "count")).alias("__first")))
    smallest = F.min(F.struct("__first.__id")).over(Window.partitionBy("__digest"))["__id"]
    told = alike.withColumn("__new", F.when(F.col("__first.__id").eqNullSafe(smallest), F.col("__first.count")).otherwise(0))
    halves = F.array(F.struct(F.col("__failed").alias("failed"), F.col("__new").alias("n")),
                     F.struct((F.col("__failed") + (1 << len(fails))).alias("failed"), (F.col("__rows") - F.col("__new")).alias("n")))
    return (told.select("__part", *[f"__{m}" for m in marks], F.inline(halves)).where("n > 0")
            .groupBy(F.col("__part").alias("part"), "failed")
            .agg(F.sum("n").alias("rows"), *[F.coalesce(F.sum(F.when(F.col(f"__{m}"), F.col("n"))), F.lit(0)).alias(m) for m in marks]))


def removal_steps(filters: int) -> tuple[np.ndarray, np.ndarray]:
    """All orders of the filters, and the step (from 0) at which each set of failed filters is removed in each.

    A min-plus product: position of a filter in an order, plus nothing where a set has the
    filter and more than any position where not; the smallest sum is the step. Sets that
    fail nothing get the number of filters.
    """
    orders = np.array(list(permutations(range(filters))), np.int64).reshape(-1, filters)
    position = np.argsort(orders, axis=1)
    passed = np.where(np.arange(1 << filters)[:, None] >> np.arange(filters) & 1, 0, filters)
    step = np.full((1 << filters, len(orders)), filters)
    for f in range(filters):
        np.minimum(step, passed[:, f, None] + position[None, :, f], out=step)
    return orders, step


def audit_orders(counts: DataFrame, letters: str, good: str = "good", toxic: str = "toxic") -> DataFrame:
    """What every filter does at every step of every order, per part; one row each.

    ``counts`` is the result of :func:`count_failures`; ``letters`` names its filters, one
    character each, by bit. Returns ``part``, ``filter_order``, ``step`` (from 1) and counts of rows:
    ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter, but removed
    before), ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost``
    (removed here and marked so), and ``shapley`` (removed by the filter, over all orders).
    Orders grow with the factorial of the filters: five have 120, eight 40,320.
    """
    filters = len(letters)
    weights = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "rows", F.col(good).alias("good"), F.col(toxic).alias("toxic"))).alias("sets"))

    def tables(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders, step = removal_steps(filters)
        names = ["".join(letters[f] for f in order) for order in orders]
        cell = np.arange(len(orders)) * (filters + 1) + step
        each = np.arange(len(orders))[:, None]
        fails = np.arange(1 << filters)[:, None] >> np.arange(filters) & 1
        for batch in batches:
            for part, sets in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                found = np.zeros((3, 1 << filters), np.int64)
                for s in sets:
                    found[:, s["failed"]] = s["rows"], s["good"], s["toxic"]
                removed = np.zeros((3, len(orders) * (filters + 1)), np.int64)
                for out, weight in zip(removed, found, strict=True):
                    np.add.at(out, cell, weight[:, None])
                removed, good_lost, toxic_lost = removed.reshape(3, len(orders), -1)[:, :, :filters]
                share = np.zeros(filters, np.int64)
                np.add.at(share, orders, removed)
                columns = [found[0].sum() - np.cumsum(removed, axis=1), removed, (found[0] @ fails)[orders] - removed,
                           found[0][1 << orders], good_lost, toxic_lost, share[orders]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * orders.size, pa.string()), pa.array(np.repeat(names, filters)),
                     pa.array((np.arange(1, filters + 1) + 0 * each).reshape(-1).astype(np.int32)), *[pa.array(c.reshape(-1)) for c in columns]],
                    ["part", "filter_order", "step", *COUNTS])

    return weights.mapInArrow(tables, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))
