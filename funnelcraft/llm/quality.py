"""Learn to score the quality of documents from labelled examples."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcraft.llm.staging import drawn, row_key, stage
from funnelcraft.functions.batches import slices
from funnelcraft.llm.words import SPACED, hashed_words

#: Words share this many vectors, by hash; with the dimensions, the size of the word table (2 MB).
BUCKETS = 1 << 14
DIMENSIONS = 32
#: Labelled documents that the network is fitted on, about; which ones is decided by a hash of their rows.
MOST_LABELLED = 60_000

#: A byte's kind in the shape of a word: upper-case, lower-case, digit, beyond ASCII, else the character itself.
_SHAPE = np.array([65 if 65 <= c <= 90 else 97 if 97 <= c <= 122 or c >= 128 else 48 if 48 <= c <= 57 else c for c in range(256)], np.uint8)
_SHAPE[[9, 10, 11, 12, 13]] = 32


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text's terms, and where each text begins: every word by its letters, then by its shape.

    The shape is the kind of a word's first two and last two bytes, so that capitals,
    digits and punctuation count too.
    """
    words = hashed_words(texts, _SHAPE)
    letters = hashed_words(texts, SPACED).hashes
    ends = np.stack((words.data[words.first], words.data[np.minimum(words.first + 1, words.last - 1)],
                     words.data[np.maximum(words.last - 2, words.first)], words.data[words.last - 1]))
    shape = np.zeros(len(words.first), np.uint64)
    for row in ends:
        shape = (shape + row + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        shape ^= shape >> np.uint64(31)
    both = np.stack((letters, shape), axis=1).reshape(-1)
    return (both % np.uint64(BUCKETS)).astype(np.int64), 2 * words.rows


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Two places and signs of each bucket's own sparse random vector."""
    drawn = np.random.default_rng(20).integers(0, 2 * DIMENSIONS, (2, BUCKETS))
    return drawn // 2, (drawn % 2 * 2 - 1).astype(np.float64)


def word_vectors(docs: DataFrame, text: str = "text", around: int = 2) -> np.ndarray:
    """Random indexing over all texts: a word's vector sums the random vectors of the terms around it.

    Each task adds up its own table; tables are summed by rows. Their size is fixed.
    """
    slabs = 64

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = _index_vectors()
        table = np.zeros(BUCKETS * DIMENSIONS)
        for batch in slices(batches, 0):
            terms, rows = _terms(batch.column(0))
            text_of = np.repeat(np.arange(batch.num_rows), np.diff(rows))
            for apart in range(1, around + 1):
                a, b = terms[:-apart], terms[apart:]
                same = text_of[:-apart] == text_of[apart:]
                a, b = a[same], b[same]
                for word, near in ((a, b), (b, a)):
                    for place, sign in zip(places, signs, strict=True):
                        table += np.bincount(word * DIMENSIONS + place[near], sign[near], len(table))
        parts = table.reshape(slabs, -1)
        used = np.flatnonzero(parts.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array([parts[k].tobytes() for k in used], pa.binary())], ["slab", "sums"])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for slab, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                sums[slab] = sums.get(slab, 0) + np.frombuffer(part)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["slab", "sums"])

    kind = "slab int, sums binary"
    summed = (docs.select(F.col(text).cast("binary").alias("text")).mapInArrow(count, kind)
              .repartition("slab").mapInArrow(add, kind).collect())
    table = np.zeros((slabs, BUCKETS * DIMENSIONS // slabs))
    for row in summed:
        table[row["slab"]] = np.frombuffer(row["sums"])
    table = table.reshape(BUCKETS, DIMENSIONS)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)).astype(np.float32)


def pooled(docs: DataFrame, vectors: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, row_key, pooled)``: the mean vector of each text's terms (little-endian floats); zeros without words."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2):
            terms, rows = _terms(batch.column(2))
            means = np.zeros((batch.num_rows, DIMENSIONS), np.float32)
            filled = np.flatnonzero(np.diff(rows))
            if len(filled):
                means[filled] = np.add.reduceat(shared.value[terms], rows[filled], axis=0) / np.diff(rows)[filled, None]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([x.tobytes() for x in means], pa.binary())], ["id", "row_key", "pooled"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return (docs.select(F.col(doc_id).alias("id"), row_key(doc_id, text).alias("row_key"), F.col(text).cast("binary").alias("text"))
            .mapInArrow(pool, f"id {kind}, row_key long, pooled binary").withColumnRenamed("id", doc_id))


class Network(NamedTuple):
    """Two layers on standardised inputs; ``temperature`` divides the output before it becomes a probability."""

    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.scale @ self.w1 + self.b1) @ self.w2 + self.b2

    def probability(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(x) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit(x: np.ndarray, y: np.ndarray, hidden: int = 24, epochs: int = 30, rate: float = 0.01) -> Network:
    """Fit by Adam on four fifths of the rows; the temperature minimises the log loss on the rest.

    Both labels weigh as they occur. With fewer than two examples of either label the
    network gives every text the share of label 1, or one half without examples.
    """
    if len(y) == 0 or min(y.sum(), len(y) - y.sum()) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        n = x.shape[1] if x.ndim == 2 else DIMENSIONS
        return Network(np.zeros(n), np.ones(n), np.zeros((n, 1)), np.zeros(1), np.zeros(1), float(np.log(share / (1 - share))), 1.0)
    rng = np.random.default_rng(7)
    order = rng.permutation(len(y))
    held, used = (order[: len(y) // 5], order[len(y) // 5 :]) if len(y) >= 50 else (order, order)
    mean, scale = x[used].mean(axis=0), x[used].std(axis=0) + 1e-6
    z, t = (x[used] - mean) / scale, y[used].astype(np.float64)
    weights = [rng.normal(0, z.shape[1] ** -0.5, (z.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(t)), max(1, len(t) // 256)):
            a = z[rows]
            h = np.tanh(a @ weights[0] + weights[1])
            error = (_sigmoid(h @ weights[2] + weights[3]) - t[rows]) / len(rows)
            back = np.outer(error, weights[2]) * (1 - h * h)
            step += 1
            for k, g in enumerate((a.T @ back, back.sum(axis=0), h.T @ error, error.sum(keepdims=True))):
                g = g + 1e-5 * weights[k]
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                weights[k] -= rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    network = Network(mean, scale, weights[0], weights[1], weights[2], float(weights[3][0]), 1.0)
    out, truth = network.logits(x[held]), y[held]
    loss = lambda t: np.mean(np.logaddexp(0, np.where(truth == 1, -out, out) / t))
    return network._replace(temperature=float(min(np.geomspace(0.25, 8, 61), key=loss)))


def score(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """Probability of label 1 for every document, learned from ``labels`` (``doc_id``, ``label`` 0 or 1).

    Word vectors come from all texts, by random indexing; a document is the mean of its
    words' vectors. A network of two layers is fitted on about ``MOST_LABELLED`` labelled
    documents, or all if there are no more. Repeated rows are scored alike. Returns for each row: id, ``row_key``, ``score`` and ``predicted`` (1 from
    0.5 on). Null and empty texts are scored as texts without words. Labels that are null,
    or contradict each other for an id, teach nothing.
    """
    vectors = stage(pooled(docs, word_vectors(docs, text), doc_id, text), "pooled")
    known = (labels.where(F.col(label).isin(0, 1)).groupBy(F.col(doc_id).alias("__id")).agg(F.min(label).alias("low"), F.max(label).alias("high"))
             .where("low = high").select("__id", F.col("low").alias("label")))
    labelled = vectors.join(known, F.col(doc_id) == F.col("__id")).select("pooled", "label", "row_key")
    examples = drawn(labelled, "row_key", MOST_LABELLED).orderBy(F.xxhash64("row_key"), "label").select("pooled", "label").toPandas()
    x = np.frombuffer(b"".join(map(bytes, examples["pooled"])), np.float32).reshape(-1, DIMENSIONS)
    network = docs.sparkSession.sparkContext.broadcast(fit(x, examples["label"].to_numpy(np.int64)))

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.float32).reshape(-1, DIMENSIONS)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(network.value.probability(x).astype(np.float64))], ["id", "row_key", "score"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return (vectors.select(F.col(doc_id).alias("id"), "row_key", "pooled").mapInArrow(judge, f"id {kind}, row_key long, score double")
            .withColumnRenamed("id", doc_id).withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
