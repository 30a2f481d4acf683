"""Score texts with a word model that backs off from pairs to single words (Katz).

The corpus is cut into blocks of about a million tokens. What a block asks about its words and
word pairs travels as packed arrays, one row per block and part of the model, so rows stay few
while all counting and looking up is spread by Spark over the parts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from funnelcraft.llm.staging import row_key, stage
from funnelcraft.functions.batches import slices
from funnelcraft.llm.words import SPACED, hashed_words
from funnelcraft.sources.tables import new_work_dir

#: Tokens of a block, unless one text has more.
BLOCK = 1_600_000
#: Counts above this are reliable and not discounted.
RELIABLE = 5
_END, _START = np.uint64(1), np.uint64(2**64 - 1)
#: In a pair the second word is told apart by 40 bits of its hash, among those that follow the same first word.
_SHORT = 40


def squeeze(x: np.ndarray, planes: int | None = None) -> bytes:
    """Compress integers or floats byte by byte: all lowest bytes, then all next ones. ``planes``: how many to keep."""
    parts = np.ascontiguousarray(x.view(np.uint8).reshape(len(x), x.itemsize).T[:planes])
    return zstandard.ZstdCompressor(level=1).compress(parts.tobytes())


def expand(data: bytes, kind: type, planes: int | None = None) -> np.ndarray:
    size = np.dtype(kind).itemsize
    parts = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(planes or size, -1)
    full = np.zeros((parts.shape[1], size), np.uint8)
    full[:, : len(parts)] = parts.T
    return full.view(kind).reshape(-1)


def discounts(seen: list[int]) -> np.ndarray:
    """Good-Turing factors for counts 0 to ``RELIABLE + 1`` (that for any higher one, 1).

    ``seen[r]`` is how many different events occurred r times. Copies in a corpus make these
    numbers uneven, so the adjusted counts come from a straight line through their
    logarithms. As Katz demands, discounts are in proportion to Good-Turing's, and what they
    set aside is the share of events seen once (at most 95 % of any count).
    """
    r = np.arange(1, RELIABLE + 2)
    n = np.array(seen[1 : RELIABLE + 2], np.float64)
    out = np.ones(RELIABLE + 2)
    if n[0]:
        some = n > 0
        slope = np.polyfit(np.log(r[some]), np.log(n[some]), 1)[0] if some.sum() > 1 else -2.0
        taken = 1 - (1 + 1 / r[:-1]) ** (min(slope, -1.1) + 1)
        out[1:-1] = 1 - np.minimum(taken * n[0] / (taken * r[:-1] * n[:-1]).sum(), 0.95)
    return out


class SingleWords(NamedTuple):
    """Probabilities of single words by their count; words never seen share one probability."""

    total: int
    factors: np.ndarray
    unknown: float
    scale: float

    @classmethod
    def of(cls, total: int, seen: list[int]) -> SingleWords:
        factors = discounts(seen)
        kept = total - sum((1 - factors[r]) * r * seen[r] for r in range(1, RELIABLE + 1))
        if not total:
            return cls(0, factors, 1.0, 0.0)
        if total - kept < 1e-9 * total:  # nothing set aside: one more token than seen
            return cls(total, factors, 1 / (total + 1), 1 / (total + 1))
        return cls(total, factors, 1 - kept / total, 1 / total)

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, self.factors[np.minimum(counts, RELIABLE + 1)] * counts * self.scale, self.unknown)


def numbered(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values of ``x`` in order, and the place of each element among them.

    As ``np.unique`` with its inverse, in about half the memory: the values are looked up
    instead of sorting their places along.
    """
    values = np.unique(x)
    places = np.empty(len(x), np.int32)
    for a in range(0, len(x), 1 << 18):
        places[a : a + (1 << 18)] = np.searchsorted(values, x[a : a + (1 << 18)])
    return values, places


class Pairs(NamedTuple):
    """The different word pairs of a block, ordered by part of the model, first word, second word.

    ``of_token`` leads from each token to its pair. A run has one part and one first word;
    ``dealt`` tells the runs whose first word has pairs in other parts too.
    """

    first: np.ndarray
    second: np.ndarray
    of_token: np.ndarray
    runs: np.ndarray
    parts: np.ndarray
    dealt: np.ndarray


def _pairs(vocabulary: np.ndarray, tokens: np.ndarray, lengths: np.ndarray, counts: np.ndarray, total: int, parts: int) -> Pairs:
    """``parts`` is the number of parts. The pairs of a first word with a large share of all tokens are dealt over all of them."""
    n = len(vocabulary)
    keys = np.concatenate(([n], tokens[:-1]))
    keys[np.cumsum(lengths)[:-1]] = n
    keys *= n + 1
    keys += tokens
    keys, of_token = numbered(keys)
    first, second = np.divmod(keys, n + 1)
    del keys
    names = np.append(vocabulary, _START)
    often = np.append(counts, counts[vocabulary == _END].sum()) * 4 * parts > total
    part = np.where(often[first], vocabulary[second] >> np.uint64(8), names[first] >> np.uint64(20)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order), dtype=np.int32)
    first, second, part = first[order], second[order], part[order].astype(np.int64)
    runs = np.flatnonzero(np.concatenate(([True], (first[1:] != first[:-1]) | (part[1:] != part[:-1]))))
    return Pairs(first, second, place[of_token], runs, part, often[first[runs]])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]


def _batch(schema: pa.Schema, **row: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([row], schema)


def _blocks(docs: DataFrame, doc_id: str, text: str, learn: str) -> DataFrame:
    """Texts as numbered tokens: every word, then one end, with the block's own vocabulary (sorted hashes)."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def block() -> pa.RecordBatch:
            ids, keys, learned, lengths, tokens = zip(*held, strict=True)
            vocabulary, local = numbered(np.concatenate(tokens))
            one = lambda arrays: pa.ListArray.from_arrays(pa.array([0, sum(map(len, arrays))], pa.int32()), pa.concat_arrays(arrays))
            binary = lambda x: pa.array([x], pa.binary())
            return pa.RecordBatch.from_arrays(
                [one(ids), one(keys), binary(squeeze(np.concatenate(learned))), binary(squeeze(np.concatenate(lengths))),
                 binary(vocabulary.tobytes()), binary(squeeze(local))],
                ["ids", "keys", "learned", "lengths", "vocabulary", "tokens"])

        for batch in slices(batches, 3):
            words = hashed_words(batch.column(3), SPACED)
            lengths = np.diff(words.rows) + 1
            tokens = np.full(lengths.sum(), _END, np.uint64)
            at = np.ones(len(tokens), bool)
            at[np.cumsum(lengths) - 1] = False
            tokens[at] = words.hashes
            held.append((batch.column(0), batch.column(1), batch.column(2).to_numpy(zero_copy_only=False).astype(np.uint8), lengths, tokens))
            if sum(len(x[4]) for x in held) >= BLOCK:
                yield block()
                held = []
        if held:
            yield block()

    kind = docs.schema[doc_id].dataType.simpleString()
    return (docs.select(F.col(doc_id).alias("id"), row_key(doc_id, text).alias("key"), F.coalesce(F.col(learn), F.lit(False)).alias("learned"),
                        F.col(text).cast("binary").alias("text"))
            .mapInArrow(cut, f"ids array<{kind}>, keys array<long>, learned binary, lengths binary, vocabulary binary, tokens binary")
            .withColumn("block", F.monotonically_increasing_id()))


def _opened(row: dict) -> tuple[np.ndarray, ...]:
    lengths = expand(row["lengths"], np.int64)
    learned = np.repeat(expand(row["learned"], np.uint8), lengths)
    return np.frombuffer(row["vocabulary"], np.uint64), expand(row["tokens"], np.int32).astype(np.int64), lengths, learned


def _joined(row: dict, name: str, kind: type) -> np.ndarray:
    """Answers from all parts of the model, in order."""
    return np.concatenate([expand(x[name], kind) for x in row["answers" if name == "totals" else "pair_answers"]])


def _whole(shares: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words with pairs in several parts, and their ``levels`` and ``others`` over all parts.

    Only words with a large share of all tokens are dealt, fewer than four for each part.
    """

    def single_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            levels = expand(row["levels"], np.int64).reshape(-1, RELIABLE + 1)
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(row["first"], np.int64)), *map(pa.array, levels.T.copy()), pa.array(expand(row["others"], np.float64))],
                                             ["first", *sizes, "others"])

    sizes = [f"level_{k}" for k in range(RELIABLE + 1)]
    rows = (shares.select("first", "levels", "others").mapInArrow(single_rows, f"first long, {', '.join(f'{c} long' for c in sizes)}, others double")
            .groupBy("first").agg(*[F.sum(c) for c in (*sizes, "others")]).collect())
    return (np.array([x[0] for x in rows], np.int64).view(np.uint64), np.array([x[1:-1] for x in rows], np.int64).reshape(-1, RELIABLE + 1),
            np.array([x[-1] for x in rows], np.float64))


def score_texts(docs: DataFrame, learn: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Probability of every text under a model learned from the rows where the boolean column ``learn`` is true.

    Tokens are a text's words (between white space of ASCII, A-Z lower-cased), then one end.
    Returns for each row: id, ``row_key``, ``n_tokens``, ``n_known`` (tokens that occur in
    training), ``train_tokens``, ``base_score`` (log10, single words with one added to each
    count) and ``score`` (log10, this model). A null text is only an end; a null ``learn`` is false.

    Pairs seen in training have their share of the first word's occurrences, discounted
    by Good-Turing. What is set aside goes to all other second words in proportion to their
    own probability, which is found the same way one level down, where unseen words share what
    is left. Probabilities after any word add up to 1. The counts of words and of pairs are
    stored as tables in the shared folder, in parts by hash.

    Repeated rows are texts like any others: each counts in training and has its own result.
    An empty table gives an empty result.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path, table = new_work_dir(spark, "blocks"), f"blocks_{id(docs)}_{np.random.default_rng().integers(2**60)}"
    try:
        # Buckets keep the blocks where they are; only the answers move to them.
        _blocks(docs, doc_id, text, learn).write.bucketBy(parts, "block").option("path", path).saveAsTable(table)
        return _score_blocks(spark.table(table), parts, docs.schema[doc_id].dataType).withColumnRenamed("id", doc_id)
    finally:
        spark.sql(f"drop table if exists {table}")  # the entry only; its files stay, as those of other written tables


def _score_blocks(blocks: DataFrame, parts: int, id_kind: DataType) -> DataFrame:
    """The result of :func:`score_texts`, written, from the blocks of :func:`_blocks` in ``parts`` buckets."""
    spark = blocks.sparkSession

    asked = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("words", pa.binary()), ("counts", pa.binary())])

    def ask_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            vocabulary, tokens, _, learned = _opened(row)
            counts = np.bincount(tokens[learned > 0], minlength=len(vocabulary))
            edges = np.searchsorted(vocabulary, np.array([2**64 * k // parts for k in range(parts)], np.uint64)).tolist() + [len(vocabulary)]
            for part, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                if b > a:
                    yield _batch(asked, part=part, block=row["block"], words=vocabulary[a:b].tobytes(), counts=squeeze(counts[a:b]))

    counted = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("words", pa.binary()), ("totals", pa.binary()), ("seen", pa.list_(pa.int64()))])

    def count_words(packs: pa.Table) -> pa.Table:
        packs = packs.to_pylist()
        words = [np.frombuffer(x["words"], np.uint64) for x in packs]
        names, at = numbered(np.concatenate(words))
        totals = np.bincount(at, np.concatenate([expand(x["counts"], np.int64) for x in packs])).astype(np.int64)
        ends = np.cumsum([len(x) for x in words])
        rows = [{"part": x["part"], "block": x["block"], "totals": squeeze(totals[at[b - len(w) : b]])} for x, w, b in zip(packs, words, ends, strict=True)]
        known = totals > 0
        seen = [int(totals.sum()), *np.bincount(np.minimum(totals[known], RELIABLE + 2), minlength=RELIABLE + 3)[1:].tolist()]
        rows.append({"part": packs[0]["part"], "words": names[known].tobytes(), "totals": squeeze(totals[known]), "seen": seen})
        return pa.Table.from_pylist(rows, counted)

    words = stage(blocks.select("block", "vocabulary", "tokens", "lengths", "learned").mapInArrow(ask_words, "part int, block long, words binary, counts binary")
                  .groupBy("part").applyInArrow(count_words, "part int, block long, words binary, totals binary, seen array<long>"), "words")
    sums = lambda df: [int(x or 0) for x in df.where("block is null").agg(*[F.sum(F.col("seen")[k]) for k in range(RELIABLE + 3)]).first()]
    total, *seen = sums(words)
    distinct, single = sum(seen), SingleWords.of(total, [0, *seen])
    answers = words.where("block is not null").groupBy("block").agg(F.array_sort(F.collect_list(F.struct("part", "totals"))).alias("answers"))
    informed = blocks.join(answers, "block")

    pair_asked = pa.schema([("part", pa.int32()), ("block", pa.int64()), *[(c, pa.binary()) for c in ("first", "dealt", "fans", "second", "single", "counts")]])

    def ask_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            vocabulary, tokens, lengths, learned = _opened(row)
            single_counts = _joined(row, "totals", np.int64)
            pairs = _pairs(vocabulary, tokens, lengths, single_counts, total, parts)
            counts = np.bincount(pairs.of_token, learned, len(pairs.first)).astype(np.int32)
            names, fans = np.append(vocabulary, _START)[pairs.first[pairs.runs]], np.diff(pairs.runs, append=len(pairs.first)).astype(np.int32)
            edges, run_edges = (np.searchsorted(x, np.arange(parts + 1)) for x in (pairs.parts, pairs.parts[pairs.runs]))
            for part in np.flatnonzero(np.diff(edges)).tolist():
                a, b, c, d = *edges[part : part + 2], *run_edges[part : part + 2]
                yield _batch(pair_asked, part=part, block=row["block"], first=names[c:d].tobytes(), dealt=squeeze(pairs.dealt[c:d]), fans=squeeze(fans[c:d]),
                             second=squeeze(vocabulary[pairs.second[a:b]], _SHORT // 8), single=squeeze(single_counts[pairs.second[a:b]]), counts=squeeze(counts[a:b]))

    pair_counted = pa.schema([("part", pa.int32()), ("block", pa.int64()), *[(c, pa.binary()) for c in ("first", "fans", "second", "pairs", "levels", "others")],
                              ("seen", pa.list_(pa.int64()))])

    def count_pairs(packs: pa.Table) -> pa.Table:
        packs = packs.to_pylist()
        firsts, fans = [np.frombuffer(x["first"], np.uint64) for x in packs], [expand(x["fans"], np.int32) for x in packs]
        names, of_run = numbered(np.concatenate(firsts))
        keys = np.concatenate([expand(x["second"], np.uint64, _SHORT // 8) for x in packs])
        keys |= np.repeat(of_run.astype(np.uint64) << np.uint64(_SHORT), np.concatenate(fans))
        keys, at = numbered(keys)
        where = np.empty(len(keys), np.int32)  # any place of each pair
        where[at] = np.arange(len(at), dtype=np.int32)
        totals = np.bincount(at, np.concatenate([expand(x["counts"], np.int32) for x in packs])).astype(np.int64)
        chance = single.probability(np.concatenate([expand(x["single"], np.int64) for x in packs])[where])
        first, known = (keys >> np.uint64(_SHORT)).astype(np.int64), totals > 0
        # Of each first word: pairs with each count up to RELIABLE, then the tokens in all others.
        levels = np.stack([*(np.bincount(first[totals == r], minlength=len(names)) for r in range(1, RELIABLE + 1)),
                           np.bincount(first, np.where(totals > RELIABLE, totals, 0), len(names))], axis=1).astype(np.int64)
        others = np.bincount(first[known], chance[known], len(names))
        dealt = np.zeros(len(names), bool)
        dealt[of_run] = np.concatenate([expand(x["dealt"], np.bool_) for x in packs])
        # This part's share of the first words that are dealt over all parts.
        rows, a, c = [{"part": packs[0]["part"], "first": names[dealt].tobytes(), "levels": squeeze(levels[dealt].reshape(-1)), "others": squeeze(others[dealt])}], 0, 0
        for pack, f, n in zip(packs, firsts, fans, strict=True):
            b, d = a + int(n.sum()), c + len(f)
            rows.append({"part": pack["part"], "block": pack["block"], "pairs": squeeze(totals[at[a:b]]),
                         "levels": squeeze(levels[of_run[c:d]].reshape(-1)), "others": squeeze(others[of_run[c:d]])})
            a, c = b, d
        rows.append({"part": packs[0]["part"], "first": names.tobytes(), "fans": squeeze(np.bincount(first[known], minlength=len(names)).astype(np.int32)),
                     "second": squeeze(keys[known], _SHORT // 8), "pairs": squeeze(totals[known]),
                     "seen": [int(totals.sum()), *np.bincount(np.minimum(totals[known], RELIABLE + 2), minlength=RELIABLE + 3)[1:].tolist()]})
        return pa.Table.from_pylist(rows, pair_counted)

    pairs = stage(informed.select("block", "vocabulary", "tokens", "lengths", "learned", "answers")
                  .mapInArrow(ask_pairs, "part int, block long, first binary, dealt binary, fans binary, second binary, single binary, counts binary")
                  .groupBy("part").applyInArrow(count_pairs, "part int, block long, first binary, fans binary, second binary, pairs binary, "
                                                "levels binary, others binary, seen array<long>"), "pairs")
    factors = discounts([0, *sums(pairs)[1:]])
    frequent = spark.sparkContext.broadcast(_whole(pairs.where("block is null and seen is null")))
    pair_answers = (pairs.where("block is not null").groupBy("block")
                    .agg(F.array_sort(F.collect_list(F.struct("part", "pairs", "levels", "others"))).alias("pair_answers")))

    def evaluate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            vocabulary, tokens, lengths, _ = _opened(row)
            counts = _joined(row, "totals", np.int64)
            own = _pairs(vocabulary, tokens, lengths, counts, total, parts)
            of_run, n = own.first[own.runs], len(vocabulary) + 1
            levels = _joined(row, "levels", np.int64).reshape(-1, RELIABLE + 1)
            levels = np.stack([np.bincount(of_run, x, n) for x in levels.T], axis=1)
            others = np.bincount(of_run, _joined(row, "others", np.float64), n)
            names, all_levels, all_others = frequent.value
            _, here, there = np.intersect1d(np.append(vocabulary, _START), names, assume_unique=True, return_indices=True)
            levels[here], others[here] = all_levels[there], all_others[there]
            chance = back_off(levels, others, factors, single)
            logs = np.log10(chance(own.first, _joined(row, "pairs", np.int64), single.probability(counts[own.second])))
            begins = np.cumsum(lengths) - lengths
            base = np.log10((counts + 1) / (total + distinct + 1))
            add = lambda x: np.add.reduceat(x, begins)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["ids"], id_type), pa.array(row["keys"], pa.int64()), pa.array(lengths), pa.array(add((counts > 0)[tokens].astype(np.int64))),
                 pa.array(add(base[tokens])), pa.array(add(logs[own.of_token]))], ["id", "row_key", "n_tokens", "n_known", "base_score", "score"])

    kind, id_type = id_kind.simpleString(), to_arrow_type(id_kind)
    scored = stage(informed.join(pair_answers, "block").select("block", "ids", "keys", "vocabulary", "tokens", "lengths", "learned", "answers", "pair_answers")
                   .mapInArrow(evaluate, f"id {kind}, row_key long, n_tokens long, n_known long, base_score double, score double"), "scores")
    return scored.withColumn("train_tokens", F.lit(total).cast("long"))


def back_off(levels: np.ndarray, others: np.ndarray, factors: np.ndarray, single: SingleWords):
    """The probability of a second word after first words described by ``levels`` and ``others``.

    Returns a function of the first words, the pairs' counts and the second words' own
    probabilities. After a word whose pairs leave nothing aside, one more occurrence than
    seen is assumed.
    """
    sizes = np.arange(1, RELIABLE + 1)
    occurred = levels[:, :-1] @ sizes + levels[:, -1]
    kept = levels[:, :-1] @ (sizes * factors[1:-1]) + levels[:, -1]
    bare = occurred - kept < 1e-9 * np.maximum(occurred, 1)
    aside = np.where(bare, 1.0, occurred - kept)
    whole = np.where(bare, occurred + 1.0, occurred)
    rest = np.maximum(1 - others, single.unknown)
    weight = np.where(occurred > 0, aside / whole / rest, 1.0)

    def chance(first: np.ndarray, counts: np.ndarray, alone: np.ndarray) -> np.ndarray:
        seen = np.where(bare[first], 1.0, factors[np.minimum(counts, RELIABLE + 1)]) * counts / whole[first]
        return np.where(counts > 0, seen, weight[first] * alone)

    return chance
