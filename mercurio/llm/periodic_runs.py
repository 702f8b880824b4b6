"""Passages that repeat one phrase over and over, found exactly by recompression.

A run is a stretch of consecutive words whose smallest period is q (words q apart are equal), of
``MIN_LENGTH`` words and ``MIN_REPEATS`` periods or more, that no neighbouring word extends.

The texts of an Arrow batch are laid end to end, each behind a separator of its own, and compressed
in turns: a stretch of one repeated symbol becomes one symbol with a count, then the symbols are
split at random in left and right ones and each left-right pair becomes one symbol. Where a symbol
is cut depends only on it and its neighbour, so equal stretches are compressed alike but for their
ends. An extension query climbs from two places as far as the grammar agrees and steps down to the
first difference, a few steps a level. Every run of period q holds a point of a grid of step
``max(MIN_LENGTH, MIN_REPEATS * q) - q`` whose word recurs q words on; such points are extended both
ways. No text is cut, and only one batch of ``BATCH_WORDS`` words (or one longer text) is held.

Words are stretches of characters other than ASCII white space. Null, empty and blank texts have
no words and no runs. Repeated rows each give a row; an empty table gives none; other columns are
not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_LENGTH = 6
MIN_REPEATS = 4
BATCH_WORDS = 1_000_000
SEED = 1

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Level(NamedTuple):
    """One sequence of the grammar and how its symbols are grouped into the next."""

    symbols: np.ndarray
    parent: np.ndarray   # place in the next level of each symbol's group
    first: np.ndarray    # place here of each group's first symbol, then the length
    repeats: bool        # groups are stretches of one symbol, not pairs

    def reversed(self) -> Level:
        """The same level read from right to left."""
        groups = len(self.first) - 1
        return Level(self.symbols[::-1], groups - 1 - self.parent[::-1], len(self.symbols) - self.first[::-1], self.repeats)


def compress(symbols: np.ndarray, enough: int) -> list[Level]:
    """Levels of the grammar of ``symbols``, until at most ``enough`` symbols are left."""
    levels, random, repeats = [], np.random.default_rng(SEED), True
    while len(symbols) > enough:
        names = int(symbols.max()) + 1
        if repeats:
            starts = np.concatenate([[True], symbols[1:] != symbols[:-1]])
        else:
            left = random.random(names) < 0.5
            side = left[symbols]
            starts = np.concatenate([[True], ~(side[:-1] & ~side[1:])])
        places = np.flatnonzero(starts)
        first = np.append(places, len(symbols))
        size = np.diff(first)
        above = symbols[places]
        grouped = np.flatnonzero(size > 1)
        if len(grouped):
            second = size[grouped] if repeats else symbols[places[grouped] + 1]
            above[grouped] = names + pd.factorize(above[grouped] * (int(second.max()) + 1) + second)[0]
            above = pd.factorize(above)[0]
        levels.append(Level(symbols, np.cumsum(starts) - 1, first, repeats))
        symbols, repeats = above, not repeats
    levels.append(Level(symbols, np.zeros(0, int), np.zeros(0, int), False))
    return levels


def common_extension(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols from each place ``a[i]`` on equal those from ``b[i]`` on.

    The places differ, and a symbol that occurs nowhere else ends the sequence, so all end.
    """
    x, y, which = a.copy(), b.copy(), np.arange(len(a))
    differ: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for symbols, parent, first, repeats in levels[:-1]:
        up = np.ones(len(x), bool)
        for _ in range(1 if repeats else 2):
            # Until both places begin a group, equal symbols are passed one (or one stretch) at a time.
            inside = np.flatnonzero(up & ((first[parent[x]] != x) | (first[parent[y]] != y)))
            same = symbols[x[inside]] == symbols[y[inside]]
            up[inside[~same]] = False
            inside = inside[same]
            if repeats:
                left_x, left_y = first[parent[x[inside]] + 1] - x[inside], first[parent[y[inside]] + 1] - y[inside]
                up[inside[left_x != left_y]] = False
                step = np.minimum(left_x, left_y)
            else:
                step = 1
            x[inside] += step
            y[inside] += step
        differ.append((x[~up], y[~up], which[~up]))
        x, y, which = parent[x[up]], parent[y[up]], which[up]
    symbols = levels[-1].symbols
    going = np.arange(len(x))
    while len(going := going[symbols[x[going]] == symbols[y[going]]]):
        x[going] += 1
        y[going] += 1
    for (symbols, parent, first, repeats), stopped in zip(levels[-2::-1], differ[::-1]):
        x, y = first[x], first[y]  # both begin groups that differ
        same = np.flatnonzero(symbols[x] == symbols[y])
        step = np.minimum(first[parent[x[same]] + 1] - x[same], first[parent[y[same]] + 1] - y[same]) if repeats else 1
        x[same] += step
        y[same] += step
        x, y, which = (np.concatenate(both) for both in zip((x, y, which), stopped))
    length = np.empty(len(a), int)
    length[which] = x - a[which]
    return length


def find_runs(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, length, period) of all runs in sequences of word numbers, by text, start and period."""
    sizes = np.array([len(t) for t in texts], int)
    order = np.argsort(-sizes, kind="stable")  # long texts first: long periods need no others
    words = max((int(t.max()) for t in texts if len(t)), default=0) + 1
    parts = [part for i, text in enumerate(order) for part in (np.array([words + i]), texts[text])]
    line = np.concatenate([*parts, [words + len(texts)]]).astype(np.int64)
    begins = np.concatenate([[0], np.cumsum(sizes[order] + 1)])  # of each text's separator
    found = [np.zeros((2, 0), int)]
    holding = len(texts)
    for period in range(1, int(sizes.max(initial=0)) // MIN_REPEATS + 1):
        least = max(MIN_LENGTH, MIN_REPEATS * period)
        while holding and sizes[order[holding - 1]] < least:
            holding -= 1
        if not holding:
            break
        end, step = begins[holding], least - period
        points = np.flatnonzero(line[:end - period:step] == line[period:end:step]) * step
        if len(points):
            found.append(np.stack([points, np.full(len(points), period)]))
    point, period = np.concatenate(found, axis=1)
    if not len(point):
        return (np.zeros(0, int),) * 4
    levels = compress(line, 2 * len(texts) + 2)
    ahead = common_extension(levels, point, point + period)
    last = len(line) - 1
    behind = common_extension([level.reversed() for level in levels], last - point, last - point - period)
    start, length = point - behind + 1, behind - 1 + period + ahead
    long = length >= np.maximum(MIN_LENGTH, MIN_REPEATS * period)
    runs = np.unique(np.stack([start[long], length[long], period[long]]), axis=1)
    smallest = np.concatenate([[True], (runs[:2, 1:] != runs[:2, :-1]).any(axis=0)])[:runs.shape[1]]
    start, length, period = runs[:, smallest]
    place = np.searchsorted(begins, start, "right") - 1
    text, start = order[place], start - begins[place] - 1
    by_text = np.lexsort((period, start, text))
    return text[by_text], start[by_text], length[by_text], period[by_text]


def _collapsed(words: list[bytes], start: np.ndarray, length: np.ndarray, period: np.ndarray) -> str:
    """The words that no run repeats, joined by spaces: each run keeps its first period."""
    if len(start):
        change = np.zeros(len(words) + 1, int)
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return b" ".join(words).decode()


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        while at < len(batch):
            texts: list[list[bytes]] = []
            held = 0
            while at + len(texts) < len(batch) and held < BATCH_WORDS:
                text = batch.column(1)[at + len(texts)].as_py()
                texts.append((text or "").encode().split())  # bytes split at ASCII white space only
                held += len(texts[-1])
            sizes = [len(t) for t in texts]
            numbers = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode().indices.to_numpy()
            text, *runs = find_runs(np.split(numbers, np.cumsum(sizes)[:-1]))
            bounds = np.searchsorted(text, np.arange(len(texts) + 1))
            kept = [_collapsed(t, *(r[a:b] for r in runs)) for t, a, b in zip(texts, bounds[:-1], bounds[1:])]
            listed = pa.StructArray.from_arrays([pa.array(r, pa.int64()) for r in runs], fields=list(_RUN))
            yield pa.record_batch([batch.column(0)[at:at + len(texts)], pa.array(sizes, pa.int64()),
                                   pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), listed),
                                   pa.array(kept, pa.string())], ["doc_id", "n_words", "runs", "collapsed"])
            at += len(texts)


def find_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, runs array<struct<start, length, period>>, collapsed)`` per row.

    Runs count words from 0 and are in order of start, then period. ``collapsed`` is the text with
    each run cut to its first period and its words joined by single spaces.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_find, f"doc_id {id_type}, n_words long, "
                                  "runs array<struct<start:long,length:long,period:long>>, collapsed string")
