"""Find stretches of text that repeat a pattern of words over and over, and cut them to one copy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcraft.functions.batches import slices
from funnelcraft.llm.words import hashed_words

_ODD = np.uint64(0x9E3779B97F4A7C15)

#: What each byte counts as: white space of ASCII separates words, everything else stays as it is.
CASED = np.array([32 if c in b" \t\n\r\v\f" else c for c in range(256)], np.uint8)


def _paired(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One name for each pair of names."""
    out = a * _ODD + b
    out ^= out >> np.uint64(29)
    out *= _ODD
    return out ^ (out >> np.uint64(32))


def find_runs(words: np.ndarray, rows: np.ndarray, least: int = 6, repeats: int = 4) -> np.ndarray:
    """All runs in several texts at once; ``words[rows[i]:rows[i + 1]]`` are the word hashes of text i.

    A run has a smallest period p (words p apart are equal), at least ``least`` and
    ``repeats * p`` words (``repeats`` is 4 or more), and ends where the period does.
    Returns one column per run, by text, start and period: text, start in the text, length, period.

    Dictionary of basic factors: every stretch of 1, 2, 4, 8 ... words gets a name, made
    from the names of its halves. In a run of period p the stretch of the first such size
    that isn't shorter than p comes again exactly p words later, so that both lie within
    twice the size. Neighbouring places with the same distance to their next occurrence
    belong to one progression; it spans the whole run. As each period is taken from one
    size only, no run is found twice. Stretches that occur once are left out of the sort at
    the next size, so few are left in ordinary prose.
    """
    text = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    end = rows[1:][text]
    names = _paired(words, text.astype(np.uint64))
    at, size, found = np.arange(len(words)), 1, []
    while len(at):
        order = np.argsort(names[at], kind="stable")
        placed = at[order]
        same = names[placed[1:]] == names[placed[:-1]]
        gap = np.zeros(len(at), np.int64)
        gap[order[:-1]] = np.where(same, placed[1:] - placed[:-1], 0)
        near = (gap > size // 2) & (gap <= size)
        place, period = at[near], gap[near]
        if len(place):
            cut = np.flatnonzero((np.diff(place) != 1) | (np.diff(period) != 0)) + 1
            first, last = np.concatenate(([0], cut)), np.concatenate((cut, [len(place)])) - 1
            length = place[last] + size + period[last] - place[first]
            good = length >= np.maximum(least, repeats * period[first])
            found.append(np.stack((place[first], length, period[first]))[:, good])
        again = gap > 0
        at = np.union1d(at[again], at[again] + gap[again])
        names = _paired(names[:-size], names[size:])
        size *= 2
        at = at[at + size <= end[at]]
    start, length, period = np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1)
    order = np.lexsort((period, start))
    start, owner = start[order], text[start[order]]
    return np.stack((owner, start - rows[owner], length[order], period[order]))


def collapse_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = 6, repeats: int = 4) -> DataFrame:
    """Per row of ``docs``: its id, ``n_words``, its ``runs`` and the ``collapsed`` text.

    ``runs`` (see :func:`find_runs`) have ``start`` (word number from 0), ``length`` and
    ``period`` in words, by start, then period. ``collapsed`` has the words that no run
    holds after its first period, joined by one space. Words are parted by white space of
    ASCII and compared as they are, case included.

    A null or empty text has no words, no runs and an empty ``collapsed``. Each row is
    judged alone: repeated rows give repeated results, an empty table an empty one, and
    further columns, whatever their names, are not read. Memory follows the longest text.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            words = hashed_words(batch.column(1), CASED)
            owner, start, length, period = find_runs(words.hashes, words.rows, least, repeats)
            change = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(change, words.rows[owner] + start + period, 1)
            np.add.at(change, words.rows[owner] + start + length, -1)
            kept = np.cumsum(change[:-1]) == 0
            # The byte before a kept word is white space; it goes along unless the word is the first kept one.
            before = np.concatenate(([0], np.cumsum(kept)))
            here = np.flatnonzero(kept)
            row = np.searchsorted(words.rows, here, "right") - 1
            first = words.first[here] - (before[here] > before[words.rows[row]])
            change = np.zeros(len(words.data) + 1, np.int8)
            change[first] += 1
            change[words.last[here]] -= 1
            data = words.data[np.cumsum(change[:-1], dtype=np.int8) > 0]
            size = np.bincount(row, words.last[here] - first, batch.num_rows).astype(np.int64)
            edges = lambda n: pa.array(np.concatenate(([0], np.cumsum(n))).astype(np.int32))
            collapsed = pa.StringArray.from_buffers(batch.num_rows, edges(size).buffers()[1], pa.py_buffer(data))
            runs = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(words.rows)), pa.ListArray.from_arrays(edges(np.bincount(owner, minlength=batch.num_rows)), runs), collapsed],
                ["id", "n_words", "runs", "collapsed"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return (docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"))
            .mapInArrow(cut, f"id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
            .withColumnRenamed("id", doc_id))
