"""Judge URLs by rules for hosts and paths."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelcraft.llm.staging import drawn

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Keys that the borders between ranges are taken from, about.
SAMPLED = 4096


def host_of(url: str) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: str) -> Column:
    """From after the host to the next ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def host_key(host: str) -> Column:
    """A host's names in reverse, each followed by a comma: all subdomains of a host begin with its key."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(","))


def judge(pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url", otherwise: str = "allow") -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` for every row's URL.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all
    subdomains, where the URL's path begins with the rule's; of several the longest
    (host and path together) wins, then the longer host, then the smaller verdict. Without
    a rule the verdict is ``otherwise``. Rules with a null are ignored; a null URL or one
    without ``://`` has neither host nor path.

    A rule covers an interval of reversed-host keys, so this is a range join. URLs are cut into
    ranges of equal size; a rule goes to each range that its interval touches. A sweep over
    the sorted range keeps a stack of the nested rules that are open. A very common host
    fills several ranges, since equal keys are told apart by their ids.
    """
    keyed = (pages.select(F.col(page_id).alias("page"), F.col(url).alias("url"))
             .withColumn("host", host_of("url")).withColumn("path", path_of("url")).drop("url")
             .withColumn("key", host_key("host")).withColumn("tie", F.xxhash64("page", "path")))
    ranges = max(1, int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    sample = sorted((r["key"], r["tie"]) for r in drawn(keyed, "tie", SAMPLED).select("key", F.xxhash64("tie").alias("tie")).collect())
    borders = sorted({sample[len(sample) * k // ranges] for k in range(1, ranges)}) if sample else []

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [bisect_right(borders, x) for x in zip(batch["key"].to_pylist(), batch["spread"].to_pylist(), strict=True)]
            yield batch.drop_columns(["spread"]).append_column("range", pa.array(places, pa.int32()))

    id_kind = pages.schema[page_id].dataType.simpleString()
    urls = (keyed.select("page", "host", "path", "key", F.xxhash64("tie").alias("spread"))
            .mapInArrow(placed, f"page {id_kind}, host string, path string, key string, range int")
            .select("range", "key", F.lit(1).alias("kind"), "page", "host", "path", F.lit(None).cast("string").alias("verdict")))

    def touched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_pylist()
            lows = [bisect_right(borders, (k, -(2**63))) for k in keys]
            highs = [bisect_right(borders, (k + "\U0010ffff", 0)) for k in keys]
            yield batch.append_column("low", pa.array(lows, pa.int32())).append_column("high", pa.array(highs, pa.int32()))

    opened = (rules.select("host", "path", "verdict").dropna().groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
              .withColumn("key", host_key("host"))
              .mapInArrow(touched, "host string, path string, verdict string, key string, low int, high int")
              .select(F.explode(F.sequence("low", "high")).alias("range"), "key", F.lit(0).alias("kind"),
                      F.lit(None).cast(id_kind).alias("page"), "host", "path", "verdict"))

    def sweep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack: list[tuple[str, str, dict[str, str], set[int]]] = []  # key, host, verdict by path, lengths of paths
        at = None
        for batch in batches:
            found = []
            for place, key, kind, host, path, verdict in zip(*(batch[c].to_pylist() for c in ("range", "key", "kind", "host", "path", "verdict")), strict=True):
                if place != at:
                    at, stack = place, []
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if kind == 0:
                    if not stack or stack[-1][0] != key:
                        stack.append((key, host, {}, set()))
                    stack[-1][2][path] = verdict
                    stack[-1][3].add(len(path))
                    continue
                fits = [(len(h) + n, len(h), h + path[:n], by_path[path[:n]]) for _, h, by_path, sizes in stack
                        for n in sizes if n <= len(path) and path[:n] in by_path]
                found.append(max(fits)[2:] if fits else (None, otherwise))
            urls = batch.filter(pc.equal(batch["kind"], 1))
            yield pa.RecordBatch.from_arrays([urls["page"], urls["host"], urls["path"], pa.array([x for x, _ in found], pa.string()), pa.array([y for _, y in found], pa.string())],
                                             ["page", "host", "path", "rule", "verdict"])

    return (urls.union(opened).repartition(ranges, "range").sortWithinPartitions("range", "key", "kind")
            .mapInArrow(sweep, f"page {id_kind}, host string, path string, rule string, verdict string").withColumnRenamed("page", page_id))
