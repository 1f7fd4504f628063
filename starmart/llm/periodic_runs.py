"""Finding stretches of words that repeat with a period, such as looping model output.

A run is a stretch of at least ``REPEATS`` periods that can't be longer. For each period
p, a grid of places p apart has three places in a row inside every such run, so only
places whose words equal those p and 2p further on need a closer look. That takes
n + n/2 + n/3 + ... comparisons for n words. How far a match goes on is read
from the longest common prefix of two suffixes:

* a difference cover is a set of places that has, for any two suffixes, one shift below
  ``COVER_STEP`` that moves both of them into it. Only suffixes that start there are sorted;
* any two suffixes are compared word by word up to that shift, and from there the
  lowest common prefix between their sorted places, from a sparse table, answers.

Texts of one batch are searched together; a separator of its own ends each of them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPEATS = 3
LEAST_WORDS = 24
# Places 0, 1, 3 and 9 of every 13: each difference modulo 13 occurs between two of them.
COVER = np.array([0, 1, 3, 9])
COVER_STEP = 13
RUN = "struct<start: long, length: long, period: long>"
# Words of a batch that are searched at once; a longer text is searched on its own.
_WORDS_AT_ONCE = 1 << 19


def _cover_shifts() -> np.ndarray:
    """For two places modulo ``COVER_STEP``, the shift that moves both into the cover."""
    place = np.arange(COVER_STEP)
    inside = np.isin(place, COVER)
    moved = (place[:, None] + place) % COVER_STEP
    return (inside[moved][:, None] & inside[moved][None]).argmax(axis=2)


_SHIFTS = _cover_shifts()


class CommonPrefixes:
    """Longest common prefixes of suffixes of ``words``, numbers whose last one occurs once."""

    def __init__(self, words: np.ndarray):
        blocks = -(-len(words) // COVER_STEP) + 1
        # Padding differs from all words and lets every suffix be shifted into the cover.
        self.words = np.r_[words, np.full((blocks + 1) * COVER_STEP - len(words), -1)]
        starts = (np.arange(blocks)[:, None] * COVER_STEP + COVER).ravel()
        block = self.words[starts[:, None] + np.arange(COVER_STEP)]
        rank = self._rank(np.lexsort(block.T[::-1]), block)
        # Ranks by the first 1, 2, 4, ... blocks; suffixes a block apart are COVER places apart in them.
        ranks, step = [rank], len(COVER)
        while rank.max() + 1 < len(rank) and step < len(rank):
            after = np.r_[rank[step:], np.full(step, -1)]
            pair = np.column_stack([rank, after])
            rank = self._rank(np.lexsort((after, rank)), pair)
            ranks.append(rank)
            step *= 2
        order = np.argsort(rank, kind="stable")
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        self.lowest = [self._neighbours(order[:-1], order[1:], ranks, block)]
        while 1 << len(self.lowest) < len(order):
            last, half = self.lowest[-1], 1 << (len(self.lowest) - 1)
            self.lowest.append(np.minimum(last[:-half], last[half:]))

    @staticmethod
    def _rank(order: np.ndarray, keys: np.ndarray) -> np.ndarray:
        found = keys[order]
        rank = np.empty(len(order), np.int64)
        rank[order] = np.cumsum(np.r_[False, (found[1:] != found[:-1]).any(axis=1)])
        return rank

    @staticmethod
    def _neighbours(a: np.ndarray, b: np.ndarray, ranks: list[np.ndarray], block: np.ndarray) -> np.ndarray:
        """Common prefix of each two sampled suffixes, from the longest blocks down to single words."""
        common, last = np.zeros(len(a), np.int64), len(block) - 1
        for level in range(len(ranks) - 1, -1, -1):
            same = (ranks[level][np.minimum(a, last)] == ranks[level][np.minimum(b, last)]) & (np.maximum(a, b) <= last)
            common += same * (COVER_STEP << level)
            a, b = a + same * (len(COVER) << level), b + same * (len(COVER) << level)
        apart = block[np.minimum(a, last)] != block[np.minimum(b, last)]
        return common + np.where(apart.any(axis=1), apart.argmax(axis=1), 0)

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words from places ``a`` and ``b`` on; no place is compared with itself."""
        shift = _SHIFTS[a % COVER_STEP, b % COVER_STEP]
        ahead = np.arange(COVER_STEP)
        apart = (self.words[a[:, None] + ahead] != self.words[b[:, None] + ahead]) & (ahead < shift[:, None])
        x, y = (self.place[(p + shift) // COVER_STEP * len(COVER) + np.searchsorted(COVER, (p + shift) % COVER_STEP)]
                for p in (a, b))
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp(high - low)[1] - 1
        found = np.zeros(len(a), np.int64)
        for n in np.unique(level):
            at = np.flatnonzero(level == n)
            found[at] = np.minimum(self.lowest[n][low[at]], self.lowest[n][high[at] - (1 << n)])
        return np.where(apart.any(axis=1), apart.argmax(axis=1), shift + found)


def _grid_matches(words: np.ndarray, sizes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, period) of grid places whose word comes again one and two periods on.

    The texts come from the longest to the shortest; those that are too short for a period are left out.
    """
    places, periods = [], []
    for p in range(1, int(sizes.max(initial=0)) // REPEATS + 1):
        fitting = int(np.searchsorted(-sizes, -max(LEAST_WORDS, REPEATS * p), side="right"))
        if not fitting:
            break
        grid = words[:ends[fitting - 1]:p]
        same = grid[1:] == grid[:-1]
        at = np.flatnonzero(same[1:] & same[:-1]) * p
        at = at[words[at + 1] == words[at + 1 + p]]
        places.append(at)
        periods.append(np.full(len(at), p))
    return np.concatenate([*places, np.zeros(0, np.int64)]), np.concatenate([*periods, np.zeros(0, np.int64)])


def runs_of(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of the runs in each text, given as numbers of its words, by start and period."""
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not texts:
        return out
    sizes = np.array([len(t) for t in texts])
    order = np.argsort(-sizes, kind="stable")
    sizes = sizes[order]
    ends = np.cumsum(sizes + 1)
    firsts = ends - sizes - 1
    words = np.concatenate([np.r_[texts[t], -2 - i] for i, t in enumerate(order)])
    at, period = _grid_matches(words, sizes, ends)
    if not len(at):
        return out
    # Only texts with such places are sorted.
    text = np.searchsorted(ends, at, side="right")
    wanted = np.unique(text)
    moved = np.zeros(len(texts), np.int64)
    moved[wanted] = np.cumsum(sizes[wanted] + 1) - sizes[wanted] - 1
    common = CommonPrefixes(np.concatenate([words[firsts[t]:ends[t]] for t in wanted]))
    first = moved[text]
    at = at - firsts[text] + first
    ahead = np.concatenate([common(at[i:i + _WORDS_AT_ONCE], at[i:i + _WORDS_AT_ONCE] + period[i:i + _WORDS_AT_ONCE])
                            for i in range(0, len(at), _WORDS_AT_ONCE)])
    found = ahead > period
    at, period, ahead, text, first = at[found], period[found], ahead[found], text[found], first[found]
    # How far the period goes back, at most one period: the grid place before sees the rest.
    back, most = np.zeros(len(at), np.int64), np.minimum(period, at - first)
    while (open_ := np.flatnonzero(back < most)).size:
        middle = (back[open_] + most[open_] + 1) // 2
        start = at[open_] - middle
        reached = common(start, start + period[open_]) >= middle
        back[open_[reached]] = middle[reached]
        most[open_[~reached]] = middle[~reached] - 1
    length = back + ahead + period
    kept = (back < period) & (length >= np.maximum(LEAST_WORDS, REPEATS * period))
    # A run also repeats with each multiple of its period; the smallest counts.
    rows = np.column_stack([text, at - back - first, length, period])[kept]
    rows = rows[np.lexsort(rows.T[::-1])]
    fresh = np.r_[True, (rows[1:, :3] != rows[:-1, :3]).any(axis=1)] if len(rows) else []
    for t, *run in rows[fresh].tolist():
        out[order[t]].append(tuple(run))
    return out


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without those that only repeat a run's first period."""
    gone = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        gone[start + period] += 1
        gone[start + length] -= 1
    gone = np.cumsum(gone)
    return b" ".join(words if not runs else [w for w, g in zip(words, gone.tolist()) if not g])


def runs_in(text: Column) -> Column:
    """Struct of the periodic ``runs`` of each text's words and the ``collapsed`` text.

    Words end at ASCII white space and are compared exactly. ``runs`` has structs (start,
    length, period) in words, by start and then period; overlapping runs each count.
    ``collapsed`` joins the words by one space and leaves out those that lie in a run
    behind its first period. NULL and blank texts have no runs and collapse to ''.
    """

    @F.arrow_udf(f"struct<runs: array<{RUN}>, collapsed: string>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        kind = pa.struct([("runs", pa.list_(run)), ("collapsed", pa.string())])
        for batch in batches:
            rows: list[dict] = []
            held: list[list[bytes]] = []

            def flush() -> None:
                numbers: dict[bytes, int] = defaultdict(count().__next__)
                found = runs_of([np.fromiter(map(numbers.__getitem__, w), np.int64, len(w)) for w in held])
                rows.extend({"runs": [dict(zip(("start", "length", "period"), r)) for r in runs],
                             "collapsed": _collapsed(words, runs).decode()} for words, runs in zip(held, found))
                held.clear()

            size = 0
            for t in batch:
                held.append((t.as_py() or "").encode("utf-8", "replace").split())
                size += len(held[-1])
                if size >= _WORDS_AT_ONCE:
                    flush()
                    size = 0
            flush()
            yield pa.array(rows, kind)

    return search(text)


def periodic_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(``id_column``, runs, collapsed) of every row; see ``runs_in``. Nothing is shuffled."""
    return documents.select(F.col(f"`{id_column}`"), runs_in(F.col(f"`{text_column}`")).alias("r")).select(
        F.col(f"`{id_column}`"), "r.runs", "r.collapsed")


def run_digests(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The number of runs, the run with the most repeats, and digests of all runs and of the collapsed text.

    Of equal numbers of repeats the first run counts, then the smaller period.
    """
    best = F.expr("""try_element_at(array_sort(runs, (a, b) -> case
        when a.length * b.period != b.length * a.period then if(a.length * b.period > b.length * a.period, -1, 1)
        when a.start != b.start then if(a.start < b.start, -1, 1)
        when a.period != b.period then if(a.period < b.period, -1, 1) else 0 end), 1)""")
    listed = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')"
    return found.withColumn("best", best).select(
        F.col(f"`{id_column}`"), F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.expr(f"sha2({listed}, 256)").alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
