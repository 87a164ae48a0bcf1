"""Periodic runs of words, found on a grammar of the text.

A run is a stretch of words that repeats itself: words `period` places apart are equal,
the period is the smallest one, the stretch is at least twice as long as the period and
at least 12 words long, and no neighbouring word carries it on.  Loops of generated text,
repeated menus and copied log lines are such runs.

1. **Re-Pair.**  Neighbouring words that occur together repeatedly are replaced by a
   nonterminal, the most frequent pairs first, until no pair repeats.  All pairs that are
   more frequent than their neighbours are replaced in the same round.  What is left is
   then paired up evenly, so every text ends as one symbol.
2. **Runs across a boundary.**  The smallest nonterminal that covers a run joins its two
   parts inside the run.  So it is enough to look, once for each nonterminal, for runs that
   cross the boundary between its parts, however often it occurs.
3. **All positions.**  These runs are moved to every place where the nonterminal stands.
   A run cut short by the end of a nonterminal lies inside the whole run, which a larger
   nonterminal has found, and is dropped.

All steps work on numpy arrays over a batch of texts.  Each text has symbols of its own.
"""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.frames import map_batches
from playlens.llm.shingles import runs_of_words

SHORTEST_RUN = 12
# Two words of a run that are a period apart start equal stretches of this many words at least.
ANCHOR = SHORTEST_RUN // 2
# Pairs of places that one step compares; bounds its memory.
PLACES_PER_STEP = 1 << 20

_PRIMES = (2147483647, 2147483629)
_BASES = (1103515245, 1664525)


class _Grammar:
    """The nonterminals of a batch of texts that are long enough to hold a run.

    `start`, `middle` and `stop` give one place of each nonterminal and where its parts meet.
    `place` lists all places, with the nonterminal in `owner`.
    """

    def __init__(self, words: np.ndarray, edges: np.ndarray) -> None:
        self._parts: list[tuple[np.ndarray, ...]] = []
        self._count = 0
        # The symbols that can still be part of a repeated pair; the others wait in `done`.
        self._symbol, self._start = words.copy(), np.arange(len(words))
        self._stop = self._start + 1
        self._last = np.zeros(len(words), dtype=bool)
        self._last[edges[1:][np.diff(edges) > 0] - 1] = True
        done: list[tuple[np.ndarray, np.ndarray]] = []
        self._next = int(words.max(initial=-1)) + 1
        while self._replace_repeated(done):
            pass
        start = np.concatenate([self._start, *(part[0] for part in done)])
        order = np.argsort(start)
        self._start, self._stop = start[order], np.concatenate([self._stop, *(part[1] for part in done)])[order]
        self._symbol, self._last = np.zeros(len(order), dtype=np.int64), np.isin(self._stop, edges)
        while self._pair_up():
            pass
        parts = zip(*self._parts) if self._parts else [[np.zeros(0, dtype=np.int64)]] * 5
        self.start, self.middle, self.stop, self.owner, self.place = map(np.concatenate, parts)

    def _keep(self, keep: np.ndarray) -> None:
        self._symbol, self._start, self._stop, self._last = (
            part[keep] for part in (self._symbol, self._start, self._stop, self._last)
        )

    def _replace_repeated(self, done: list) -> bool:
        """One round: replace each repeated pair that is more frequent than its neighbours."""
        pairs = np.flatnonzero(~self._last)
        _, kind, count = np.unique(
            self._symbol[pairs] * self._next + self._symbol[pairs + 1], return_inverse=True, return_counts=True
        )
        repeated = count[kind] > 1
        pairs, kind = pairs[repeated], kind[repeated]
        # Pairs differ in rank, so only overlapping copies of a pair, as in "a a a", can tie.
        rank = np.zeros(len(self._symbol) + 1, dtype=np.int64)
        rank[pairs + 1] = count[kind] * len(count) + kind + 1
        # A symbol without a repeated pair never gets one, since larger pairs are rarer.
        live = (rank[1:] > 0) | (rank[:-1] > 0)
        if not live.all():
            done.append((self._start[~live], self._stop[~live]))
            self._last = rank[1:] == 0
            self._keep(live)
            rank = np.append(0, rank[1:][live])
        if not len(pairs):
            return False
        here, before, after = rank[1:], rank[:-1], np.append(rank[2:], 0)
        place = np.arange(len(here))
        first = here != before
        offset = place - np.maximum.accumulate(np.where(first, place, 0))
        chosen = np.flatnonzero((here > 0) & (offset % 2 == 0) & (~first | (before < here)) & (after <= here))
        self._merge(chosen, here[chosen])
        return True

    def _pair_up(self) -> bool:
        """One round: join neighbours two by two; false once each text is a single symbol."""
        place = np.arange(len(self._last))
        first = np.append(True, self._last)[: len(place)]
        offset = place - np.maximum.accumulate(np.where(first, place, 0))
        chosen = np.flatnonzero((offset % 2 == 0) & ~self._last)
        if not len(chosen):
            return False
        self._merge(chosen, chosen)
        return True

    def _merge(self, chosen: np.ndarray, kind: np.ndarray) -> None:
        """Replace the symbols at `chosen` and behind them; equal kinds get the same nonterminal."""
        _, first, owner = np.unique(kind, return_index=True, return_inverse=True)
        start, middle, stop = self._start[chosen], self._stop[chosen], self._stop[chosen + 1]
        long = (stop - start)[first] >= SHORTEST_RUN
        if long.any():
            number = np.cumsum(long) - 1 + self._count
            held = long[owner]
            self._parts.append((start[first][long], middle[first][long], stop[first][long], number[owner[held]], start[held]))
            self._count += int(long.sum())
        self._symbol[chosen] = self._next + owner
        self._stop[chosen] = stop
        self._last[chosen] = self._last[chosen + 1]
        self._next += len(first)
        keep = np.ones(len(self._symbol), dtype=bool)
        keep[chosen + 1] = False
        self._keep(keep)


def _powers(base: int, prime: int, count: int) -> np.ndarray:
    powers, factor = np.ones(1, dtype=np.int64), base % prime
    while len(powers) < count:
        powers = np.concatenate((powers, powers * factor % prime))
        factor = factor * factor % prime
    return powers[:count]


class _Extensions:
    """How far two places of a text stay equal, by comparing sums over its prefixes."""

    def __init__(self, words: np.ndarray) -> None:
        self._sums, self._steps = [], []
        for base, prime in zip(_BASES, _PRIMES):
            steps = _powers(base, prime, len(words) + 1)
            values = (words * 2654435761 + 12345) % prime
            self._sums.append(np.append(0, np.cumsum(values * steps[:-1] % prime) % prime))
            self._steps.append(steps)

    def _equal(self, x: np.ndarray, y: np.ndarray, length: np.ndarray) -> np.ndarray:
        same = np.ones(len(x), dtype=bool)
        for sums, steps, prime in zip(self._sums, self._steps, _PRIMES):
            one = (sums[x + length] - sums[x]) % prime * steps[y - x] % prime
            same &= one == (sums[y + length] - sums[y]) % prime
        return same

    def _longest(self, limit: np.ndarray, equal) -> np.ndarray:
        found = np.zeros(len(limit), dtype=np.int64)
        step = 1 << int(limit.max(initial=0)).bit_length()
        while step:
            longer = np.flatnonzero(found + step <= limit)
            longer = longer[equal(longer, found[longer] + step)]
            found[longer] += step
            step >>= 1
        return found

    def forward(self, x: np.ndarray, y: np.ndarray, limit: np.ndarray) -> np.ndarray:
        return self._longest(limit, lambda at, length: self._equal(x[at], y[at], length))

    def backward(self, x: np.ndarray, y: np.ndarray, limit: np.ndarray) -> np.ndarray:
        return self._longest(limit, lambda at, length: self._equal(x[at] - length, y[at] - length, length))


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from low to high - 1 of each row, with the row they belong to."""
    sizes = np.maximum(high - low, 0)
    row = np.repeat(np.arange(len(sizes)), sizes)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[row]


def _equal_places(words: np.ndarray, grammar: _Grammar):
    """Places x < y near each boundary that start equal words, as a run across it must have.

    Yields the nonterminals with x and y.  Periods of up to SHORTEST_RUN words are tried one
    by one.  For a longer period, the ANCHOR words before or behind the boundary stand
    again inside the nonterminal, a period away.
    """
    start, middle, stop = grammar.start, grammar.middle, grammar.stop
    for period in range(1, SHORTEST_RUN + 1):
        for x in (middle - 1, middle - period):
            inside = np.flatnonzero((x >= start) & (x + period < stop))
            at = x[inside]
            same = words[at] == words[at + period]
            yield inside[same], at[same], at[same] + period
    if len(words) < ANCHOR:
        return
    _, gram, count = np.unique(runs_of_words(words.astype(np.uint64), ANCHOR), return_inverse=True, return_counts=True)
    repeated = np.flatnonzero(count[gram] > 1)
    known = np.sort(gram[repeated] * len(words) + repeated)
    for anchor in (middle - ANCHOR, middle):
        inside = np.flatnonzero((anchor >= start) & (anchor + ANCHOR <= stop))
        inside = inside[count[gram[anchor[inside]]] > 1]
        base = gram[anchor[inside]] * len(words)
        low = np.searchsorted(known, base + start[inside])
        high = np.searchsorted(known, base + stop[inside] - ANCHOR, side="right")
        steps = np.cumsum(high - low) // PLACES_PER_STEP
        for step in np.unique(steps):
            part = np.flatnonzero(steps == step)
            row, at = _ranges(low[part], high[part])
            owner = inside[part][row]
            one, other = anchor[owner], known[at] % len(words)
            far = np.abs(one - other) > SHORTEST_RUN
            yield owner[far], np.minimum(one, other)[far], np.maximum(one, other)[far]


def find_runs(words: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs, by start and period.

    `words` are the word numbers of several texts in a row, which share no number.  Text k
    goes from edges[k] to edges[k + 1].
    """
    grammar = _Grammar(words, edges)
    extensions = _Extensions(words)
    found = []
    for owner, x, y in _equal_places(words, grammar):
        period = y - x
        short = 2 * period <= grammar.stop[owner] - grammar.start[owner]
        owner, x, y, period = owner[short], x[short], y[short], period[short]
        first = x - extensions.backward(x, y, x - grammar.start[owner])
        end = y + extensions.forward(x, y, grammar.stop[owner] - y)
        across = (first < grammar.middle[owner]) & (end > grammar.middle[owner])
        run = across & (end - first >= np.maximum(SHORTEST_RUN, 2 * period))
        if run.any():
            found.append(np.unique(np.stack((owner, first, end, period))[:, run], axis=1))
    if not found:
        return (np.zeros(0, dtype=np.int64),) * 3
    owner, first, end, period = np.unique(np.concatenate(found, axis=1), axis=1)
    smallest = np.append(True, (np.diff(owner) != 0) | (np.diff(first) != 0) | (np.diff(end) != 0))
    owner, first, end, period = owner[smallest], first[smallest], end[smallest], period[smallest]

    # To every place of the nonterminal.
    order = np.argsort(grammar.owner, kind="stable")
    places = grammar.owner[order]
    row, at = _ranges(np.searchsorted(places, owner), np.searchsorted(places, owner, side="right"))
    shift = grammar.place[order][at] - grammar.start[owner[row]]
    first, end, period = first[row] + shift, end[row] + shift, period[row]

    # Of runs with equal periods, those inside another one are only parts of it.
    order = np.lexsort((-end, first, period))
    first, end, period = first[order], end[order], period[order]
    reach = np.maximum.accumulate(end + period * (len(words) + 1))
    whole = np.append(True, reach[1:] > reach[:-1])
    first, end, period = first[whole], end[whole], period[whole]
    # Multiples of a period cover the same words.
    order = np.lexsort((period, end, first))
    first, end, period = first[order], end[order], period[order]
    smallest = np.append(True, (np.diff(first) != 0) | (np.diff(end) != 0))
    first, end, period = first[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, first))
    return first[order], end[order], period[order]


def _runs_of_texts(doc_ids: list, texts: list) -> tuple:
    split, numbers, edges = [], [], [0]
    for text in texts:
        words = (text or "").encode("utf-8", "surrogatepass").split()
        # A word's number is the place where it stands first.
        known: dict[bytes, int] = {}
        numbers.append(np.fromiter(map(known.setdefault, words, itertools.count(edges[-1])), np.int64, len(words)))
        edges.append(edges[-1] + len(words))
        split.append(words)
    first, end, period = find_runs(np.concatenate(numbers), np.array(edges))
    bounds = np.searchsorted(first, edges)
    runs, collapsed = [], []
    for k, words in enumerate(split):
        own = slice(bounds[k], bounds[k + 1])
        rows = list(zip((first[own] - edges[k]).tolist(), (end[own] - first[own]).tolist(), period[own].tolist()))
        if rows:
            keep = np.ones(len(words), dtype=bool)
            for start, length, step in rows:
                keep[start + step : start + length] = False
            words = [words[at] for at in np.flatnonzero(keep)]
        runs.append([dict(zip(("start", "length", "period"), row)) for row in rows])
        collapsed.append(b" ".join(words))
    return doc_ids, np.diff(edges), runs, collapsed


def periodic_runs(documents: DataFrame) -> DataFrame:
    """The periodic runs of each text, and the text with one period left of each.

    Needs doc_id and text; other columns are ignored.  Words are separated by white space
    (the space, tab, line feed, vertical tab, form feed and carriage return).  Returns
    doc_id, n_words, runs (start, length and period in words, by start and period) and
    collapsed: the words that no run holds after its first period, joined by spaces.

    A null, empty or blank text has no runs and an empty collapsed text.  Each row is
    treated alone, so repeated rows give repeated results, and an empty table gives none.
    """
    return map_batches(
        documents.select("doc_id", "text"),
        _runs_of_texts,
        f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_words long, "
        "runs array<struct<start: long, length: long, period: long>>, collapsed string",
    )


def run_digests(documents: DataFrame) -> DataFrame:
    """One row for each document: its longest run, and digests of all runs and of the collapsed text.

    The longest run is the first of equally long ones.  Without a run its columns are null.
    """
    run = F.col("longest")
    listed = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    found = periodic_runs(documents).withColumn(
        "longest",
        F.array_max(F.transform("runs", lambda r: F.struct(
            r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")
        ))),
    )
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-run["start"]).alias("start"),
        run["length"].alias("length"),
        (-run["period"]).alias("period"),
        F.floor(1000 * run["length"] / -run["period"]).alias("exponent_milli"),
        F.sha2(F.concat_ws("", listed), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed"), 256).alias("collapsed_sha256"),
    )
