"""Find passages of benchmark items in documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelcraft.llm.staging import row_key, stage
from funnelcraft.functions.batches import slices
from funnelcraft.llm.words import LETTERS, hashed_words, mixed

#: Bits of the filter that every task gets: its size (1 MB) doesn't depend on the data.
FILTER_BITS = 23


def _slots(hashes: np.ndarray, size: int) -> np.ndarray:
    """The filter's slot of each run of ``size`` words."""
    return mixed(hashes, size) >> np.uint64(64 - FILTER_BITS)


def _stretches(inside: np.ndarray, rows: np.ndarray) -> list[list[int]]:
    """``[first, end)`` of each stretch of marked words; none reaches into the next text."""
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cut = rows[1:-1][(rows[1:-1] > 0) & (rows[1:-1] < len(inside))]
    begins[cut] = inside[cut]
    ends[cut - 1] = inside[cut - 1]
    return np.stack((np.flatnonzero(begins), np.flatnonzero(ends) + 1), axis=1).tolist()


def item_windows(items: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """``(words, item)`` for every ``window`` consecutive words of an item; all words of a shorter one."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            words, texts, rows = hashed_words(batch.column(1), LETTERS), [], []
            for row, (a, b) in enumerate(zip(words.rows, words.rows[1:], strict=False)):
                cuts = [(k, min(k + window, b)) for k in range(a, max(a + 1, b - window + 1))] if b > a else []
                texts += [words.text(*x) for x in cuts]
                rows += [row] * len(cuts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()), batch.column(0).take(pa.array(rows, pa.int64()))], ["words", "item"])

    kind = items.schema[item_id].dataType.simpleString()
    return items.select(item_id, F.col(text).cast("binary").alias("text")).mapInArrow(cut, f"words string, item {kind}")


def find_passages(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", window: int = 13, shingle: int = 3) -> DataFrame:
    """Words of each document that stand in a passage of an item.

    A passage is ``window`` consecutive words of an item, or all words of a shorter
    item. It occurs where the same words follow each other in a document. Returns,
    for each row of ``docs``: its id, ``row_key``, ``n_words``, ``n_hit`` (words inside
    any occurrence) and ``items`` (ids of items with an occurrence, distinct).

    One pass over the texts keeps only runs of words whose shingles may come from an
    item. Equal runs are then looked at once. A set join with prefix filter finds the
    candidates: a passage needs all its shingles, so its rarest one (by occurrences in
    the documents) is a sufficient prefix. Position and length rule out candidates that
    would reach over a run's ends, and the words themselves decide.

    Null texts have no words. Rows equal in id and text are judged alike, each once.
    Items without words match nothing; equal items all count. A null item id counts
    for hit words but not among ``items``.
    """
    spark = docs.sparkSession
    passages = stage(item_windows(items, item_id, item_text, window).groupBy("words")
                     .agg(F.collect_set("item").alias("items"))
                     .withColumn("passage_id", F.monotonically_increasing_id()), "passages")
    n = F.size(F.split("words", " "))
    sizes = [r[0] for r in passages.select(F.least(n, F.lit(shingle))).distinct().collect()]  # at most `shingle` values
    least = passages.agg(F.min(n)).first()[0] or 0

    def slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            words = hashed_words(batch.column(0), LETTERS)
            ends = zip(words.rows, words.rows[1:], strict=False)
            found = [_slots(words.hashes[a:b], min(shingle, b - a)) for a, b in ends]
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(found)).astype(np.int64))], ["slot"])

    taken = passages.select(F.col("words").cast("binary")).mapInArrow(slots, "slot long").distinct().toPandas()["slot"].to_numpy(np.int64)
    allowed = np.zeros(1 << FILTER_BITS, bool)
    allowed[taken] = True
    shared = spark.sparkContext.broadcast(np.packbits(allowed).tobytes())

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(np.frombuffer(shared.value, np.uint8)).view(bool)
        for batch in slices(batches, 2):
            words = hashed_words(batch.column(2), LETTERS)
            mark = np.zeros(len(words.hashes) + 1, np.int32)
            row_of = np.repeat(np.arange(batch.num_rows), np.diff(words.rows))
            for size in sizes:
                hit = np.flatnonzero(bits[_slots(words.hashes, size)])
                hit = hit[row_of[hit] == row_of[hit + size - 1]]
                mark[hit] += 1
                mark[hit + size] -= 1
            inside = np.cumsum(mark) > 0
            runs: list[list[str]] = [[] for _ in range(batch.num_rows)]
            for a, b in _stretches(inside[:-1], words.rows):
                if b - a >= least:
                    runs[row_of[a]].append(words.text(a, b))
            counts = np.diff(words.rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(runs, pa.list_(pa.string()))],
                ["id", "row_key", "n_words", "runs"])

    kind = docs.schema[doc_id].dataType.simpleString()
    scanned = stage(
        docs.select(F.col(doc_id).alias("id"), row_key(doc_id, text).alias("row_key"), F.col(text).cast("binary").alias("text"))
        .mapInArrow(scan, f"id {kind}, row_key long, n_words long, runs array<string>")
        .withColumn("row", F.monotonically_increasing_id()), "scanned")

    in_rows = scanned.select("row", F.explode("runs").alias("run"))
    runs = stage(in_rows.groupBy("run").count().withColumn("words", F.split("run", " "))
                 .withColumn("run_id", F.monotonically_increasing_id()), "runs")
    matched = stage(_match(runs, passages, sizes, shingle), "matched")
    hits = (in_rows.join(matched, "run").groupBy("row")
            .agg(F.sum("n_hit").alias("n_hit"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")))
    return (scanned.drop("runs").join(hits, "row", "left")
            .select(F.col("id").alias(doc_id), "row_key", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast(hits.schema["items"].dataType)).alias("items")))


def _shingles(words: str, size) -> Column:
    """``(at, shingle)`` for every run of ``size`` words of an array column."""
    count = F.size(words) - size + 1
    return F.when(count > 0, F.transform(
        F.sequence(F.lit(1), F.greatest(count, F.lit(1))),
        lambda k: F.struct(k.alias("at"), F.array_join(F.slice(words, k, size), " ").alias("shingle"))))


def _match(runs: DataFrame, passages: DataFrame, sizes: list[int], shingle: int) -> DataFrame:
    """``(run, n_hit, items)`` for runs that hold a passage. Texts stay behind until candidates are known."""
    none = F.lit(None).cast("array<struct<at:int,shingle:string>>")
    each = runs.select("run_id", "count", F.size("words").alias("length"), F.inline(F.flatten(F.array_compact(
        F.array(*[_shingles("words", F.lit(s)) for s in sizes] or [none])))))
    rarity = each.groupBy("shingle").agg(F.sum("count").alias("seen"))
    passages = passages.withColumn("passage", F.split("words", " ")).withColumn("n", F.size("passage"))
    rarest = (passages.select("passage_id", "n", F.inline(_shingles("passage", F.least("n", F.lit(shingle)))))
              .join(rarity, "shingle")
              .groupBy("passage_id", "n").agg(F.min(F.struct("seen", "shingle", "at")).alias("rarest"))
              .select("passage_id", "n", F.col("rarest.shingle").alias("shingle"), F.col("rarest.at").alias("offset")))
    candidates = (each.join(rarest, "shingle").withColumn("start", F.col("at") - F.col("offset") + 1)
                  .where("start >= 1 and start + n - 1 <= length").select("run_id", "passage_id", "start", "n"))
    found = (candidates.join(passages.select("passage_id", "passage", "items"), "passage_id")
             .join(runs.select("run_id", "run", "words"), "run_id")
             .where(F.slice("words", F.col("start"), F.col("n")) == F.col("passage"))
             .select("run", "items", F.sequence("start", F.col("start") + F.col("n") - 1).alias("at")))
    return found.groupBy("run").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("at")))).alias("n_hit"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))


def contaminated() -> Column:
    """Whether a row of :func:`find_passages` has a twentieth of its words or more in passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
