"""Link embedding vectors that point in nearly the same direction."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcraft.llm.components import connected_components
from funnelcraft.llm.grouping import bounds, common_keys, meet_in_tiles, whole_groups
from funnelcraft.llm.simhash import Forest
from funnelcraft.llm.staging import drawn, stage

#: Vectors that the rotations are learned from, about; chosen by a hash of their ids.
MOST_LEARNED = 20_000
#: Vectors compared in one group; a more common key is dealt out over several groups.
GROUP = 2048
#: Vectors of the most common label that share an entry of a hash table, about.
ENTRY = 32
#: Code bits that distances are told by before vectors are fetched; a multiple of 64.
BITS = 128


class Quantiser(NamedTuple):
    """Binary codes by sign: one number per table, and :data:`BITS` bits to tell distances by."""

    mean: np.ndarray
    rotations: np.ndarray
    tables: int
    width: int

    def codes(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bits = (x - self.mean) @ self.rotations >= 0
        keys = bits[:, : self.tables * self.width].reshape(len(x), self.tables, self.width) @ (1 << np.arange(self.width))
        return keys.astype(np.int32), np.packbits(bits[:, :BITS], axis=1).view(np.int64)


def differing_bits(mean: np.ndarray, cosine: float) -> float:
    """Share of code bits in which two unit vectors at this cosine differ; centring them widens their angle."""
    shift = min(mean @ mean, 0.99)
    return math.acos(max((cosine - shift) / (1 - shift), 0)) / math.pi


def plan_tables(common: int, differing: float, missed: float) -> tuple[int, int]:
    """Number and width of the hash tables for labels of up to ``common`` vectors.

    Each doubling takes one more bit, so entries stay as long; wider tables find a pair less often, so more are needed.
    """
    width = min(max(math.ceil(math.log2(max(common, 1) / ENTRY)), 1), 30)
    return math.ceil(math.log(missed) / math.log1p(-((1 - differing) ** width))), width


def learn_codes(x: np.ndarray, common: int, least: float, missed: float, turns: int = 20) -> Quantiser:
    """Iterative quantisation: rotate centred vectors so that their signs lose least.

    Each turn takes the signs as the wanted corners of a cube and solves for the rotation
    that brings the vectors nearest to them. This also evens out the variance over the bits,
    so each splits the vectors about in half. One rotation gives as many bits as a vector
    has components; further ones start elsewhere and give more.
    """
    mean = x.mean(axis=0)
    tables, width = plan_tables(common, differing_bits(mean, least), missed)
    v = x - mean
    rng, found, size = np.random.default_rng(11), [], x.shape[1]
    for _ in range(-(-max(tables * width, BITS) // size)):
        rotation = np.linalg.qr(rng.normal(size=(size, size)))[0]
        for _ in range(turns):
            left, _, right = np.linalg.svd(v.T @ np.where(v @ rotation >= 0, 1.0, -1.0))
            rotation = left @ right
        found.append(rotation)
    return Quantiser(mean, np.concatenate(found, axis=1), tables, width)


def _unit_rows(vectors: pa.Array, kind: str, size: int | None = None) -> np.ndarray:
    rows = [np.frombuffer(x, kind).astype(np.float64) for x in vectors.to_pylist()]
    x = np.stack([np.pad(r, (0, size - len(r))) for r in rows] if size else rows)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def link_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
                 least: float = 0.93, missed: float = 0.01) -> DataFrame:
    """Links between vectors of equal label with a cosine of ``least`` or more, and their groups.

    Returns one row per distinct row of the three columns: id, ``n_links`` (other vectors
    linked directly) and ``component_id`` (the smallest id reachable over links, its own
    included). Vectors that are null, empty, zero or hold a null or a number that isn't finite link with
    nothing; so do null labels. Vectors of different lengths don't link. An empty table gives none.

    Equal vectors are one point with a weight. Only short codes of the points go to the hash
    tables. There, points with no other one near by :data:`BITS` bits drop out; the vectors
    of the rest are fetched and compared. No linked pair is counted twice: it belongs to the
    first table in which both meet. Pairs never leave their group; a point returns its
    number of links and one neighbour. ``missed`` is the share of pairs at the threshold that
    may share no entry; nearer pairs are found almost surely. The tables are sized for it.
    """
    kind = "<f8" if vectors.schema[embedding].dataType.elementType.simpleString() == "double" else "<f4"
    id_kind, label_kind = (vectors.schema[c].dataType.simpleString() for c in (vec_id, label))

    def checked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, found = batch.column(2), []
            for row in column:
                x = np.array([], kind) if row.values is None or row.values.null_count else row.values.to_numpy(zero_copy_only=False).astype(kind)
                found.append(x.tobytes() if len(x) and np.isfinite(x).all() and x.any() else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.binary())], ["id", "label", "vector"])

    rows = stage(vectors.select(F.col(vec_id).alias("id"), F.col(label).alias("label"), F.col(embedding))
                 .mapInArrow(checked, f"id {id_kind}, label {label_kind}, vector binary").withColumn("mark", F.unhex(F.md5("vector"))), "vectors")
    usable = rows.where("mark is not null and label is not null")
    common, distinct, longest = usable.groupBy("label").agg(F.approx_count_distinct("mark").alias("n"), F.max(F.length("vector")).alias("bytes")).agg(
        F.max("n"), F.sum("n"), F.max("bytes")).first()
    size = (longest or 8) // int(kind[-1])
    sample = drawn(usable, "mark", MOST_LEARNED, distinct or 0).select("vector").distinct().orderBy("vector").toArrow()["vector"].combine_chunks()
    quantiser = learn_codes(_unit_rows(sample, kind, size) if len(sample) else np.zeros((1, size)), common or 0, least, missed)
    differing = BITS * differing_bits(quantiser.mean, least)
    radius = differing + 4 * math.sqrt(differing)  # four standard deviations

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes, bits = quantiser.codes(_unit_rows(batch.column(4), kind, size))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(codes), pa.list_(pa.int32())), pa.array(list(bits), pa.list_(pa.int64()))],
                                                 ["label", "mark", "point", "weight", "vector", "codes", "bits"])

    copies = usable.select("label", "mark", "id").distinct().groupBy("label", "mark").agg(F.min("id").alias("point"), F.count("*").alias("weight"))
    points = stage(copies.join(usable.groupBy("label", "mark").agg(F.any_value("vector").alias("vector")), ["label", "mark"]).mapInArrow(
        encode, f"label {label_kind}, mark binary, point {id_kind}, weight long, vector binary, codes array<int>, bits array<long>"), "points")
    entries = points.select("point", "bits", "label", F.length("vector").alias("bytes"), F.posexplode("codes").alias("table", "code")).select(
        F.xxhash64("table", "label", "bytes", "code").alias("key"), "point", "bits", "table")

    def sift(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, keys in whole_groups(batches, "key"):
            tile, crossed = (group[c].to_numpy() for c in ("tile", "crossed"))
            bits = group["bits"].combine_chunks().flatten().to_numpy().reshape(len(keys), -1)
            near, i, step = np.zeros(len(keys), bool), np.arange(len(keys)), 0
            while len(i):  # rows and those `step` places on, as long as both have one key
                step += 1
                i = i[i + step < len(keys)]
                i = i[keys[i] == keys[i + step]]
                close = i[(np.bitwise_count(bits[i] ^ bits[i + step]).sum(axis=1) <= radius) & (~crossed[i] | (tile[i] != tile[i + step]))]
                near[close] = near[close + step] = True
            yield from group.select(["key", "point", "table", "tile", "crossed"]).filter(pa.array(near)).to_batches()

    common_entries = common_keys(entries, "key", "point", GROUP, every=16)
    near = stage(meet_in_tiles(entries, "key", "point", GROUP, common_entries).repartition("key").sortWithinPartitions("key")
                 .select("key", "point", F.col("table").cast("int"), "tile", "crossed", "bits")
                 .mapInArrow(sift, f"key long, point {id_kind}, table int, tile int, crossed boolean"), "near")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, keys in whole_groups(batches, "key"):
            edges = bounds(keys)
            out = []
            ids, weights, tile, crossed, table = (group[c].to_numpy() for c in ("point", "weight", "tile", "crossed", "table"))
            codes = group["codes"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            packed = group["vector"].combine_chunks()
            for a, b in zip(edges, edges[1:], strict=False):
                if b - a < 2:
                    continue
                x = _unit_rows(packed.slice(a, b - a), kind)
                i, j = np.nonzero(np.triu(x @ x.T >= least, 1))
                first = np.argmax(codes[a + i] == codes[a + j], axis=1) == table[a]
                new = first & (not crossed[a] or tile[a + i] != tile[a + j])
                i, j = i[new], j[new]
                if len(i):
                    links = np.bincount(i, weights[a + j], b - a) + np.bincount(j, weights[a + i], b - a)
                    forest = Forest(b - a)
                    forest.join(i, j)
                    linked = np.flatnonzero(links)
                    out.append((ids[a + linked], links[linked].astype(np.int64), ids[a + forest.roots()[linked]]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], ["a", "links", "b"])

    found = stage(near.join(points.select("point", "weight", "vector", "codes"), "point").repartition("key").sortWithinPartitions("key")
                  .mapInArrow(compare, f"a {id_kind}, links long, b {id_kind}"), "links")
    totals = found.groupBy("a").agg(F.sum("links").alias("links"))
    members = connected_components(found.select(F.col("a").cast("long"), F.col("b").cast("long")))
    reached = (points.join(totals, F.col("point") == F.col("a"), "left").join(members, F.col("point") == F.col("node"), "left")
               .select(F.col("label").alias("_label"), F.col("mark").alias("_mark"),
                       (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                       F.coalesce("component", "point").alias("component_id")))
    return (rows.select("id", "label", "mark").distinct()
            .join(stage(reached, "reached"), (F.col("label") == F.col("_label")) & (F.col("mark") == F.col("_mark")), "left")
            .select(F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id")))
