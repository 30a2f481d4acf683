"""Tokenize documents and pack them into sequences of bounded length."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from funnelcraft.llm.staging import row_key, stage
from funnelcraft.functions.batches import slices

#: Split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

def byte_level_encoder(path: str) -> tiktoken.Encoding:
    """An encoder for a byte-level BPE vocabulary (the path of its JSON file).

    Gives the ids that the file's own library gives, several times faster, if asked with
    ``allowed_special="all"``: the string of an added token in a text is that one token.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spelled = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    special = {x["content"]: x["id"] for x in described.get("added_tokens", [])}
    ranks = {bytes(spelled[c] for c in word): k for word, k in described["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_ids(path: str) -> Callable[[str], list[int]]:
    """A function from a text to its ids in the vocabulary, whatever the text.

    The fast encoder can't split some texts, such as a million spaces in a row; these few
    go to the vocabulary's own library.
    """
    encoder = byte_level_encoder(path)
    slow = cache(lambda: Tokenizer.from_file(path))

    def ids(text: str) -> list[int]:
        try:
            return encoder.encode(text, allowed_special="all")
        except ValueError:
            return slow().encode(text, add_special_tokens=False).ids

    return ids


def pieces(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
           max_tokens: int = 1024, end_id: int = 2) -> DataFrame:
    """Cut each document's token ids, ``end_id`` after the last, into pieces of ``max_tokens`` at most.

    Only longer documents are cut; then the first piece is the shorter one. Returns per
    piece: id, ``row_key``, ``piece`` (from 0), ``start`` (ids before it), ``length`` and
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers). A null text is
    empty. ``tokenizer`` is the path of a byte-level BPE vocabulary (JSON) that every
    executor can read.
    """
    last = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_ids(tokenizer)
        for batch in slices(batches, 2):
            rows, values = [], []
            for row, content in enumerate(batch.column(2).to_pylist()):
                ids = np.array(encode(content or ""), "<u4").tobytes() + last
                n = len(ids) // 4
                edges = [0, *range(n % max_tokens or max_tokens, n + 1, max_tokens)]
                for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                    rows.append(row)
                    values.append((k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
            columns = np.array(values, np.int64).reshape(-1, 4).T
            taken = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(taken), batch.column(1).take(taken), pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])],
                ["id", "row_key", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return (docs.select(F.col(doc_id).alias("id"), row_key(doc_id, text).alias("row_key"), F.col(text).alias("text"))
            .mapInArrow(cut, f"id {kind}, row_key long, piece int, start long, length long, ids_crc32 long")
            .withColumnRenamed("id", doc_id))


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Best-fit packing of ``counts[length]`` pieces per length, longest first, without naming a piece.

    Sequences filled alike are handled together as a range of numbers, so the work and the
    plan depend on ``capacity`` and not on the number of pieces. Returns slots
    ``(length, rank, sequence, offset)``: pieces of that length from that rank (from 0) up
    to the next slot's take the sequences from that number on, one each, at that offset.
    """
    free: dict[int, list[tuple[int, int]]] = {}  # space left: ranges (first sequence, how many)
    slots, opened = [], 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            space = next((s for s in range(length, capacity) if free.get(s)), None)
            if space is None:
                space, each = capacity, capacity // length
                first, many = opened, max(1, left // each)
                opened += many
            else:
                first, many = free[space].pop()
                each = space // length
            if left < each * many:  # the last sequences get fewer
                whole, rest = divmod(left, each)
                if whole:
                    if many > whole:
                        free.setdefault(space, []).append((first + whole, many - whole))
                    many = whole
                else:
                    if many > 1:
                        free.setdefault(space, []).append((first + 1, many - 1))
                    many, each = 1, rest
            for k in range(each):
                slots.append((length, rank, first, capacity - space + k * length))
                rank += many
                left -= many
            if space > each * length:
                free.setdefault(space - each * length, []).append((first, many))
    return slots


def pack(parts: DataFrame, length: str = "length", capacity: int = 1024, shards: int | None = None) -> DataFrame:
    """Give every row a place in a sequence: ``parts`` with ``sequence_id`` and ``offset``, gapless from 0.

    Needs 1 <= length <= capacity. The plan is made from the counts per length alone (at
    most ``capacity`` numbers reach the driver). Rows then take planned slots by their rank
    among rows of equal length. Ranks are counted in ``shards`` parts of each length, so a
    length that most rows have is spread over as many tasks. Which of equally long rows
    gets which slot doesn't matter; the table is written once before ranks are taken.
    """
    spark = parts.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = stage(parts.withColumn("__row", F.monotonically_increasing_id()).withColumn("__shard", F.pmod(F.xxhash64("__row"), F.lit(shards))), "pieces")
    sizes = stage(parts.groupBy(F.col(length).alias("__length"), "__shard").count(), "piece-counts")
    counts = {int(n): int(c) for n, c in sizes.groupBy("__length").agg(F.sum("count")).collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    plan = np.array(plan_slots(counts, capacity), np.int64).reshape(-1, 4)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    shared = spark.sparkContext.broadcast(plan)

    before = Window.partitionBy("__length").orderBy("__shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__length", F.col("__shard").alias("__part"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__before"))
    ranked = (parts.join(offsets, (F.col(length) == F.col("__length")) & (F.col("__shard") == F.col("__part")))
              .withColumn("__rank", F.col("__before") + F.row_number().over(Window.partitionBy("__length", "__part").orderBy("__row")) - 1))

    @F.pandas_udf("sequence_id long, offset long")
    def slot(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        slots = shared.value
        size, rank = lengths.to_numpy(np.int64), ranks.to_numpy(np.int64)
        at = np.searchsorted((slots[:, 0] << 48) + slots[:, 1], (size << 48) + rank, "right") - 1
        return pd.DataFrame({"sequence_id": slots[at, 2] + rank - slots[at, 1], "offset": slots[at, 3]})

    keep = [c for c in parts.columns if c not in ("__row", "__shard")]
    return ranked.withColumn("__slot", slot(length, "__rank")).select(*keep, "__slot.sequence_id", "__slot.offset")
