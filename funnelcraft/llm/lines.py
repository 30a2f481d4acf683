"""Delete runs of lines that repeat an earlier passage."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelcraft.llm.staging import row_key, stage

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
WINDOW_COLUMNS = ("first", "last", "at", "low", "content")


def line_windows(text: bytes, min_words: int) -> np.ndarray:
    """The shortest spans of whole lines with ``min_words`` words or more, one column each.

    Rows: first line, line after the last, line with the smallest hash in the span (the
    earliest of equals), that hash, and a hash of all lines in order. From every line one
    span runs forwards and one backwards, so each run of lines that is long enough is
    covered by spans inside it.
    """
    lines = text.split(b"\n")
    n = len(lines)
    words = np.fromiter((len(x.split()) for x in lines), np.int64, n)
    seen = np.concatenate(([0], np.cumsum(words)))
    if seen[-1] < min_words:
        return np.zeros((5, 0), np.int64)
    hashes = np.fromiter((xxhash.xxh64_intdigest(x.strip()) for x in lines), np.uint64, n)
    starts = np.flatnonzero(seen[:-1] + min_words <= seen[-1])
    ends = np.flatnonzero(seen >= min_words)
    spans = np.concatenate((
        np.stack((starts, np.searchsorted(seen, seen[starts] + min_words))),
        np.stack((np.searchsorted(seen, seen[ends] - min_words, "right") - 1, ends))), axis=1)
    spans = np.unique(spans, axis=1)
    first, last = spans
    order = np.argsort(hashes, kind="stable")
    rank = np.empty(n + 1, np.int64)
    rank[order] = np.arange(n)
    rank[n] = n
    at = order[np.minimum.reduceat(rank, spans.T.reshape(-1))[::2]]
    powers = np.cumprod(np.full(n, _BASE))
    back = np.cumprod(np.full(n, _INVERSE))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * powers)))
    content = (total[last] - total[first]) * back[first] + (last - first).astype(np.uint64)
    return np.stack((first, last, at, hashes[at].view(np.int64), content.view(np.int64)))


def repeated_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 50) -> DataFrame:
    """Line numbers (from 0) that repeat earlier text: ``(doc_id, row_key, removed)``, one row per document with any.

    A line goes if it lies in a run of consecutive lines, together ``min_words`` words or
    more, that occurs at an earlier place too; places are ordered by id, then line.
    Lines are compared without outer white space.

    Winnowing: the smallest line hash of each window of ``min_words`` words is its
    fingerprint. Two equal runs choose the same lines, so a window whose fingerprint
    occurs nowhere else is no repeat and is dropped first. The others look up the first
    place of their whole content, which is one row however common the passage is, and
    matches grow in both directions through the windows that begin and end at their
    neighbouring lines. The first place itself stays, also where it overlaps its repeat.

    Rows equal in id and text are one document. Null and short texts repeat nothing.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [line_windows(x or b"", min_words) for x in batch.column(2).to_pylist()]
            rows = pa.array(np.repeat(np.arange(len(found)), [x.shape[1] for x in found]))
            values = np.concatenate(found, axis=1) if found else np.zeros((5, 0), np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), *map(pa.array, values)],
                ["id", "row_key", *WINDOW_COLUMNS])

    kind = docs.schema[doc_id].dataType.simpleString()
    windows = stage(
        docs.select(F.col(doc_id).alias("id"), row_key(doc_id, text).alias("row_key"), F.col(text).cast("binary").alias("text"))
        .mapInArrow(cut, f"id {kind}, row_key long, " + ", ".join(f"{c} long" for c in WINDOW_COLUMNS)), "line-windows")
    place = F.xxhash64("row_key", "at")
    # Stored, so that Spark can split the join where one line is in very many windows.
    shared = stage(windows.groupBy("low").agg(F.min(place).alias("p"), F.max(place).alias("q")).where("p != q").select("low"), "shared-lines")
    alive = windows.join(shared, "low", "left_semi")
    origin = F.struct("id", "row_key", "first")
    firsts = stage(alive.groupBy("content").agg(F.min(origin).alias("origin"), F.max(origin).alias("latest")).where("origin != latest"), "firsts")
    inside = F.col("row_key") == F.col("origin.row_key")
    begin = F.when(inside, F.greatest(F.col("first"), F.col("origin.first") + F.col("last") - F.col("first"))).otherwise(F.col("first"))
    later = (alive.join(firsts, "content").where(origin != F.col("origin"))
             .select("id", "row_key", begin.alias("begin"), "last").where("begin < last"))
    return (later.groupBy("id", "row_key")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.sequence("begin", F.col("last") - 1))))).alias("removed"))
            .withColumnRenamed("id", doc_id))


@F.pandas_udf(T.StringType())
def _without(texts: pd.Series, removed: pd.Series) -> pd.Series:
    def rest(text: str | None, gone: np.ndarray | None) -> str | None:
        if text is None or gone is None:
            return text
        drop = set(gone.tolist())
        return "\n".join(x for k, x in enumerate(text.split("\n")) if k not in drop)

    return pd.Series([rest(t, g) for t, g in zip(texts, removed, strict=True)], dtype=object)


def drop_repeated_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 50,
                       counted_as: str | None = None) -> DataFrame:
    """``docs`` with the lines of :func:`repeated_runs` taken out of ``text``; every row and column stays.

    A document that only repeats others is left with an empty text. ``counted_as`` names a
    further column for the number of lines taken out.
    """
    runs = repeated_runs(docs, doc_id, text, min_words).select(F.col("row_key").alias("__key"), F.col("removed").alias("__removed"))
    joined = docs.withColumn("__row", row_key(doc_id, text)).join(runs, F.col("__row") == F.col("__key"), "left")
    touched = F.col("__removed").isNotNull()
    out = joined.withColumn("__text", _without(F.when(touched, F.col(text)), "__removed"))
    if counted_as:
        out = out.withColumn(counted_as, F.when(touched, F.size("__removed")).otherwise(0))
    return out.withColumn(text, F.when(touched, F.col("__text")).otherwise(F.col(text))).drop("__row", "__key", "__removed", "__text")
