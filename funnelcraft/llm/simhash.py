"""Group documents whose SimHash fingerprints differ in few bits."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcraft.llm.components import connected_components
from funnelcraft.llm.grouping import bounds, meet_in_tiles, whole_groups
from funnelcraft.llm.staging import row_key, stage
from funnelcraft.functions.batches import slices

#: Fingerprints compared in one group; a more common key is dealt out over several groups.
GROUP = 1 << 12
_ALL = np.uint64(2**64 - 1)


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text's word shingles: a bit is 1 if more than half of their hashes have it."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    firsts = [0, *ends[:-shingle].tolist()]
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(firsts, (ends[shingle - 1 :] - 1).tolist(), strict=True)), np.uint64, len(firsts))
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 4096):
        part = hashes[k : k + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``(doc_id, row_key, code)`` for each row; ``code`` is the fingerprint as a signed long.

    Words lie between white space characters of ASCII; A-Z are lower-cased. A text with
    fewer words than a shingle is one shingle; one without words, or null, has code 0.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2):
            codes = np.array([fingerprint(x or b"", shingle) for x in batch.column(2).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(codes.view(np.int64))], ["id", "row_key", "code"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return (docs.select(F.col(doc_id).alias("id"), row_key(doc_id, text).alias("row_key"), F.col(text).cast("binary").alias("text"))
            .mapInArrow(scan, f"id {kind}, row_key long, code long").withColumnRenamed("id", doc_id))


class Forest:
    """Components of numbered points, joined link by link."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def roots(self) -> np.ndarray:
        while (up := self.parent[self.parent]).tobytes() != self.parent.tobytes():
            self.parent = up
        return self.parent

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        roots = self.roots()
        new = roots[a] != roots[b]
        for x, y in zip(a[new].tolist(), b[new].tolist(), strict=True):
            while self.parent[x] != x:
                x = self.parent[x]
            while self.parent[y] != y:
                y = self.parent[y]
            self.parent[max(x, y)] = min(x, y)


def close_codes(codes: np.ndarray, groups: np.ndarray, distance: int) -> np.ndarray:
    """For each of ``codes`` the first one it is linked to, directly or by others of its group.

    ``groups`` has equal neighbours for a group. Codes link at ``distance`` or fewer
    differing bits. Bit k of all codes lies in one row of packed words, so 64 pairs at the
    same stretch apart are compared by one operation. Carry-save counters of a few bits
    start so high that they run over at ``distance + 1``; words in which all pairs have
    run over, or belong to different groups, are left out from then on.
    """
    n = len(codes)
    forest, width = Forest(n), n // 64 + 2
    bits = np.zeros((64, width * 64), np.uint8)
    bits[:, :n] = np.unpackbits(codes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").T
    planes = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)
    size = distance.bit_length()
    begin = (1 << size) - 1 - distance
    for apart in range(1, n):
        same = groups[apart:] == groups[:-apart]
        roots = forest.roots()
        same &= roots[apart:] != roots[:-apart]
        if not same.any():
            if not (groups[apart:] == groups[:-apart]).any():
                break
            continue
        open_pairs = np.packbits(np.pad(same, (0, width * 64 - len(same))), bitorder="little").view(np.uint64)
        at = np.flatnonzero(open_pairs)
        alive = open_pairs[at]
        counters = [np.full(len(at), _ALL if begin >> k & 1 else 0, np.uint64) for k in range(size)]
        jump, shift = divmod(apart, 64)
        for k in range(64):
            there = np.minimum(at + jump, width - 1)
            other = planes[k, there] >> np.uint64(shift)
            if shift:
                other |= planes[k, np.minimum(there + 1, width - 1)] << np.uint64(64 - shift)
            carry = planes[k, at] ^ other
            for c in counters:
                carry, c[:] = c & carry, c ^ carry
            alive = alive & ~carry
            if k % 8 == 7:
                keep = alive != 0
                if not keep.any():
                    break
                at, alive, counters = at[keep], alive[keep], [c[keep] for c in counters]
        else:
            near = np.unpackbits(alive.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            word, bit = np.nonzero(near)
            first = at[word] * 64 + bit
            forest.join(first, first + apart)
    return forest.roots()


def _masks(distance: int) -> list[int]:
    """Bits of which, for any two codes ``distance`` apart at most, one set is equal in both.

    Of ``distance + 1`` bands one must be equal; of as many parts of the other bits one more.
    """
    split = lambda bits: [bits[len(bits) * k // (distance + 1) : len(bits) * (k + 1) // (distance + 1)] for k in range(distance + 1)]
    masks = []
    for band in split(list(range(64))):
        masks += [sum(1 << b for b in [*band, *part]) for part in split([b for b in range(64) if b not in band])]
    return [m - (m >> 63 << 64) for m in masks]


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """Groups of documents linked by fingerprints with ``distance`` or fewer differing bits.

    Returns for each row: id, ``row_key``, ``code``, ``component_id`` (the smallest id
    reachable over links, its own included) and ``kept`` (true for one document of each
    group, that with the smallest id). Rows equal in id and text are copies of one
    document; all have the same values. Null ids come last and are kept only in a group
    without another id.

    Each distinct fingerprint is compared once, however many documents have it, and only
    within groups that share enough bits, which no close pair can miss. A group returns a
    spanning tree of its links instead of all pairs.
    """
    coded = stage(fingerprints(docs, doc_id, text, shingle), "fingerprints")
    order = F.struct(F.col(doc_id).isNull().alias("null"), F.col(doc_id).alias("id"), F.col("row_key").alias("key"))
    codes = stage(coded.groupBy("code").agg(F.min(order).alias("least")), "codes")
    keys = F.array(*[F.xxhash64(F.lit(k), F.col("code").bitwiseAND(F.lit(m))) for k, m in enumerate(_masks(distance))])
    grouped = meet_in_tiles(codes.select("code", F.explode(keys).alias("key")), "key", "code", GROUP)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, keys in whole_groups(batches, "key"):
            codes, edges = table["code"].to_numpy(), bounds(keys)
            sizes = np.diff(edges)
            small = np.repeat((sizes > 1) & (sizes <= 64), sizes)
            parts = [np.flatnonzero(small), *(np.arange(edges[k], edges[k + 1]) for k in np.flatnonzero(sizes > 64))]
            for part in parts:
                own = codes[part]
                to = close_codes(own.view(np.uint64), keys[part], distance) if len(part) else part
                linked = to != np.arange(len(part))
                yield pa.RecordBatch.from_arrays([pa.array(own[linked]), pa.array(own[to[linked]])], ["a", "b"])

    links = (grouped.select("key", "code").repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a long, b long"))
    members = connected_components(links)
    joined = codes.join(members, F.col("code") == F.col("node"), "left").select("code", "least", F.coalesce("component", "code").alias("component"))
    groups = stage(joined.groupBy("component").agg(F.min("least").alias("first")), "groups")
    placed = stage(joined.select("code", "component").join(groups, "component").select(F.col("code").alias("_code"), "first"), "placed")
    return (coded.join(placed, F.col("code") == F.col("_code"))
            .select(doc_id, "row_key", "code", F.col("first.id").alias("component_id"), (F.col("row_key") == F.col("first.key")).alias("kept")))
