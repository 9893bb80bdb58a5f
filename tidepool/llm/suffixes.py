"""Sorting all suffixes of a collection of strings on disk, with the lengths of their common prefixes.

A string is a row of positive whole numbers and then a 0; the 0 of one string equals that of no other.
A suffix *rises* if the next one of its string is larger, else it *falls*.  The rising suffixes that
follow a falling one are sorted first, by numbering the stretches between them and sorting the
strings of these numbers the same way.  All others are induced: whoever meets the suffixes in order
also meets their predecessors, sorted by all but the first symbol, and puts them into a queue by that
symbol.

Collections that fit in memory are sorted there instead, by their suffixes' first few symbols and then
by twice as many each time.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from typing import Any

import numpy as np

_MAX = np.uint64(2**64 - 1)
_SYMBOL, _LATER, _CARRIED = np.uint64(33), np.uint64(1 << 32), np.uint64(16)
_BLOCK = 1 << 16
_STEP = 1 << 13
_HELD = 1 << 22
#: Two ranks and a position of so many suffixes fit in 63 bits.
_PLACE_BITS = 21


def _pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    made = np.empty((len(first), 2), np.uint64)
    made[:, 0], made[:, 1] = first, second
    return made


def _sorted(pairs: np.ndarray) -> np.ndarray:
    return pairs[np.argsort(pairs[:, 0], kind="stable")]


def on_disk(folder: str, kind: Any, size: int) -> np.ndarray:
    """An array of zeros in a file, of which the system keeps in memory what is in use."""
    path = os.path.join(folder, uuid.uuid4().hex)
    made = np.asarray(np.memmap(path, kind, "w+", shape=size)) if size else np.zeros(0, kind)
    if size:
        os.unlink(path)  # the mapping keeps the data until it is dropped
    return made


def _blocks(size: int) -> Iterator[slice]:
    for at in range(0, size, 16 * _BLOCK):
        yield slice(at, min(size, at + 16 * _BLOCK))


def _places(flags: np.ndarray, folder: str) -> np.ndarray:
    """Where ``flags`` are set."""
    found, at = on_disk(folder, np.int64, int(np.count_nonzero(flags))), 0
    for block in _blocks(len(flags)):
        own = np.flatnonzero(flags[block]) + block.start
        found[at : at + len(own)] = own
        at += len(own)
    return found


class Spool:
    """Pairs of numbers, written to a file one after another and then read from any place."""

    def __init__(self, folder: str):
        self.path = os.path.join(folder, uuid.uuid4().hex)
        self.file = open(self.path, "wb")

    def add(self, pairs: np.ndarray) -> None:
        pairs.tofile(self.file)

    def read(self) -> np.ndarray:
        self.file.close()
        pairs = np.asarray(np.memmap(self.path, np.uint64, "r")).reshape(-1, 2) if os.path.getsize(self.path) else np.empty((0, 2), np.uint64)
        os.unlink(self.path)
        return pairs

    def backwards(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions and common prefixes, last first.  A prefix is shared with the position before, so it moves on by one."""
        pairs = self.read()
        following = np.zeros(1, np.uint64)
        for end in range(len(pairs), 0, -_BLOCK):
            block = pairs[max(0, end - _BLOCK) : end][::-1]
            yield block[:, 0].astype(np.int64), np.concatenate((following, block[:-1, 1])).astype(np.int64)
            following = block[-1:, 1]


class TupleQueue:
    """A priority queue of suffix tuples (key, carried values) in sorted runs, of which only the next blocks are in memory.

    New tuples wait in memory; ``held`` of them are sorted into a run on disk.
    """

    def __init__(self, folder: str, held: int = _HELD):
        self.folder, self.held = folder, held
        self.near, self.limit = np.empty((0, 2), np.uint64), np.uint64(0)
        self.fresh: list[np.ndarray] = []
        self.young: list[list] = []
        self.runs: list[list] = []
        self.waiting = 0

    def add_run(self, sorted_pairs: np.ndarray) -> None:
        self.runs.append([sorted_pairs, 0])

    def push(self, pairs: np.ndarray) -> None:
        inside = pairs[:, 0] < self.limit
        if inside.any():
            new = _sorted(pairs[inside])
            self.near = np.insert(self.near, np.searchsorted(self.near[:, 0], new[:, 0]), new, axis=0)
            pairs = pairs[~inside]
        if len(pairs):
            self.fresh.append(pairs)
            self.waiting += len(pairs)
            if self.waiting >= self.held:
                self._write()

    def _write(self) -> None:
        spool = Spool(self.folder)
        spool.add(_sorted(np.concatenate(self.fresh + [pairs[at:] for pairs, at in self.young])))
        self.runs.append([spool.read(), 0])
        self.fresh, self.young, self.waiting = [], [], 0

    def head(self, size: int) -> np.ndarray:
        """The next tuples in order, at most ``size``; none if the queue is empty."""
        if not len(self.near):
            self._refill()
        return self.near[:size]

    def drop(self, size: int) -> None:
        self.near = self.near[size:]

    def _refill(self) -> None:
        if self.fresh:
            self.young.append([_sorted(np.concatenate(self.fresh)), 0])
            self.fresh = []
        self.young, self.runs = ([run for run in runs if run[1] < len(run[0])] for runs in (self.young, self.runs))
        while len(self.young) > 1 and len(self.young[-2][0]) - self.young[-2][1] <= 2 * (len(self.young[-1][0]) - self.young[-1][1]):
            self.young[-2:] = [[_sorted(np.concatenate([pairs[at:] for pairs, at in self.young[-2:]])), 0]]
        every = self.young + self.runs
        step = _STEP
        self.limit = min((pairs[at + step, 0] for pairs, at in every if at + step < len(pairs)), default=_MAX)
        for side in ("left", "right"):  # if nothing lies under the limit, one key fills a whole step: then that key is next
            taken = [pairs[at : at + int(np.searchsorted(pairs[at : at + step, 0], self.limit, side))] for pairs, at in every]
            if any(map(len, taken)):
                break
        for run, pairs in zip(every, taken, strict=True):
            run[1] += len(pairs)
        self.waiting -= sum(map(len, taken[: len(self.young)]))
        self.near = _sorted(np.concatenate([self.near, *taken]))


def _range_minima(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The smallest of ``values`` from place ``first`` to ``last``, for many pairs of places."""
    if not len(first):
        return first
    level = np.frexp((last - first + 1).astype(float))[1] - 1
    table = np.empty((level.max() + 1, len(values)), values.dtype)
    table[0] = values
    for k in range(1, len(table)):
        half = 1 << k - 1
        table[k] = table[k - 1]
        np.minimum(table[k - 1, :-half], table[k - 1, half:], out=table[k, :-half])
    return np.minimum(table[level, first], table[level, last + 1 - (1 << level)])


def _extend(symbols: np.ndarray, a: np.ndarray, b: np.ndarray, known: np.ndarray, cap: int) -> np.ndarray:
    """The common prefixes of the suffixes at ``a`` and ``b``, of which ``known`` symbols are known, up to ``cap``."""
    common = np.minimum(known, cap)
    active = np.flatnonzero(common < cap)
    while len(active):
        symbol = symbols[a[active] + common[active]]
        active = active[(symbol > 0) & (symbol == symbols[b[active] + common[active]])]
        common[active] += 1
        active = active[common[active] < cap]
    return common


def _induce(symbols: np.ndarray, wanted: np.ndarray, seeds: Iterator[tuple[np.ndarray, np.ndarray]], cap: int, top: int, folder: str, held: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted suffixes: ``seeds`` and, before those that begin alike, the ``wanted`` ones that they induce.

    ``seeds`` come sorted, with the common prefix of each and the one before.  With ``top`` (the
    largest symbol) everything goes from the largest suffix to the smallest.  Tuples carry a
    suffix's position and its common prefix with the tuple before it under the same symbol: one
    more than the least common prefix met since that one was induced.
    """
    queue, spool, n_seeds = TupleQueue(folder, held), Spool(folder), 0
    rank = (lambda found: (top - found.astype(np.int64)).astype(np.uint64) << _SYMBOL) if top else (lambda found: found.astype(np.uint64) << _SYMBOL)
    for at, common in seeds:
        spool.add(_pairs(rank(symbols[at]) | _LATER | np.arange(n_seeds, n_seeds + len(at)).astype(np.uint64), at.astype(np.uint64) << _CARRIED | common.astype(np.uint64)))
        n_seeds += len(at)
    queue.add_run(spool.read())
    induced_at = on_disk(folder, np.int64, int(symbols.max(initial=0)) + 1)  # by symbol, when its last tuple was made
    recent = np.zeros(cap, np.int64)  # by length, when a common prefix of at most that length was last met
    scanned, size, last_key, last_at = 1, _BLOCK, _MAX, 0
    while len(head := queue.head(size)):
        key, at = head[:, 0], (head[:, 1] >> _CARRIED).astype(np.int64)
        grows = wanted[at - 1]
        before = symbols[at - 1]
        made = np.where(grows, rank(before) | np.arange(scanned, scanned + len(at)).astype(np.uint64), _MAX)
        # What a tuple induces may belong before the next ones of this batch, which then have to wait.
        late = np.flatnonzero(key[1:] > np.minimum.accumulate(made)[:-1])
        n = int(late[0]) + 1 if len(late) else len(at)
        key, at, common = key[:n], at[:n], (head[:n, 1] & np.uint64(0xFFFF)).astype(np.int64)
        queue.drop(n)

        previous = np.concatenate(([last_key], key[:-1]))
        other = key >> _SYMBOL != previous >> _SYMBOL
        common[other] = 0
        turn = np.flatnonzero(~other & ((key ^ previous) & _LATER > 0))
        if len(turn):
            common[turn] = _extend(symbols, at[turn], np.concatenate(([last_at], at[:-1]))[turn], np.ones(len(turn), np.int64), cap)
        yield at, common

        new = np.flatnonzero(grows[:n])
        if len(new):
            new = new[np.argsort(before[new], kind="stable")]
            symbol = before[new]
            first = np.concatenate(([True], symbol[1:] != symbol[:-1]))
            least = np.empty(len(new), np.int64)
            since = induced_at[symbol[first]]
            met = np.minimum(np.searchsorted(recent, since, side="right"), np.minimum.accumulate(common)[new[first]])
            least[first] = np.where(since > 0, met + 1, 0)
            again = np.flatnonzero(~first)
            least[again] = _range_minima(common, new[again - 1] + 1, new[again]) + 1
            final = np.concatenate((first[1:], [True]))
            induced_at[symbol[final]] = scanned + new[final]
            queue.push(_pairs(made[new], (at[new] - 1).astype(np.uint64) << _CARRIED | np.minimum(least, cap).astype(np.uint64)))
        reached = np.searchsorted(np.minimum.accumulate(common[::-1])[::-1], np.arange(cap), side="right")
        recent = np.where(reached > 0, scanned + reached - 1, recent)
        scanned, last_key, last_at = scanned + n, key[-1], at[-1]
        size = min(_BLOCK, max(256, 2 * n))


def _rising(symbols: np.ndarray, folder: str) -> np.ndarray:
    """Which suffixes are smaller than the next one of their string; those of the final 0s count as such."""
    rising = on_disk(folder, bool, len(symbols))
    rising[-1:] = True
    for block in reversed(list(_blocks(len(symbols) - 1))):
        own, following = symbols[block], symbols[block.start + 1 : block.stop + 1]
        differs = np.append(own != following, True)
        decided = np.where(differs, np.arange(len(differs)), len(differs))
        decided = np.minimum.accumulate(decided[::-1])[::-1][:-1]
        rising[block] = np.append(own < following, rising[block.stop])[decided] | (own == 0)
    return rising


def _starred(symbols: np.ndarray, rising: np.ndarray, folder: str) -> np.ndarray:
    """Which suffixes rise after a falling one, and the final 0s."""
    starred = on_disk(folder, bool, len(symbols))
    for block in _blocks(len(symbols)):
        before = np.append(rising[block.start - 1] if block.start else True, rising[block.start : block.stop - 1])
        starred[block] = rising[block] & ~before | (symbols[block] == 0)
    return starred


def _number(symbols: np.ndarray, rising: np.ndarray, stars: np.ndarray, starred: np.ndarray, cap: int, folder: str, held: int) -> tuple[np.ndarray, bool]:
    """Numbers for the stretches from each star to the next, in their order, equal for equal ones; and whether all differ.

    Stretches are compared symbol by symbol, each time by way of a queue.  Those equal in ``cap``
    symbols may get one number.
    """
    numbers = on_disk(folder, np.int64, len(stars))
    n_active = len(stars) - int(np.count_nonzero(symbols == 0))
    different = 0

    def push(queue: TupleQueue, own: np.ndarray, group: np.ndarray | int, offset: int) -> None:
        at = stars[own] + offset
        groups = np.full(len(own), group).astype(np.uint64)
        queue.push(_pairs(groups << np.uint64(32) | symbols[at].astype(np.uint64) << np.uint64(1) | rising[at], own))

    queue = TupleQueue(folder, held)
    for block in _blocks(len(stars)):
        push(queue, np.flatnonzero(symbols[stars[block]]) + block.start, len(stars) - n_active, 0)
    for offset in range(cap):
        waiting, last, index, group_at, part_at = TupleQueue(folder, held), _MAX, 0, 0, 0
        while len(head := queue.head(_BLOCK)):
            queue.drop(len(head))
            key, own = head[:, 0], head[:, 1].astype(np.int64)
            previous = np.concatenate(([last], key[:-1]))
            places = np.arange(index, index + len(key))
            group_at = np.maximum.accumulate(np.where(key >> np.uint64(32) != previous >> np.uint64(32), places, group_at))
            new_part = key != previous
            part_at = np.maximum.accumulate(np.where(new_part, places, part_at))
            group = (key >> np.uint64(32)).astype(np.int64) + part_at - group_at
            ends = starred[stars[own] + offset] & (offset > 0) | (offset == cap - 1)
            numbers[own[ends]] = group[ends]
            different += int((new_part & ends).sum())
            if not ends.all():
                push(waiting, own[~ends], group[~ends], offset + 1)
            last, index, group_at, part_at = key[-1], index + len(key), group_at[-1], part_at[-1]
        if not index:
            break
        queue = waiting
    return numbers, different == n_active


def _sort_in_memory(symbols: np.ndarray, cap: int) -> tuple[np.ndarray, np.ndarray]:
    """What ``sort_suffixes`` gives, as one batch, for fewer than 2^21 symbols.

    Suffixes are ranked by their first symbols; the ranks of a suffix and of a later one of its string
    then rank it by up to twice as many.  All ranks are kept, as they tell how far neighbours agree.
    """
    n = len(symbols)
    cap = min(cap, n)
    ends = np.flatnonzero(symbols == 0)
    left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(n)
    places, mask = np.arange(n, dtype=np.uint64), np.uint64((1 << _PLACE_BITS) - 1)
    width = int(symbols.max()).bit_length() or 1
    size = min(cap, max(1, (64 - _PLACE_BITS) // width))
    heads = np.zeros(n, np.uint64)
    for offset in range(size):
        heads <<= np.uint64(width)
        heads[: n - offset] |= np.where(left[: n - offset] > offset, symbols[offset:], 0).astype(np.uint64)
    ranks: list[tuple[int, np.ndarray]] = []
    while True:
        ordered = np.sort(heads << np.uint64(_PLACE_BITS) | places)
        order = (ordered & mask).astype(np.int64)
        ordered >>= np.uint64(_PLACE_BITS)
        differs = ordered[1:] != ordered[:-1]
        rank = np.zeros(n, np.uint32)
        rank[order[1:]] = np.cumsum(differs, dtype=np.uint32)
        if size == cap:
            break
        ranks.append((size, rank))
        offset = min(size, cap - size)
        heads = rank.astype(np.uint64) << np.uint64(_PLACE_BITS)
        heads[: n - offset] |= np.where(left[: n - offset] > offset, rank[offset:], 0)
        size += offset

    order, differs = order[len(ends) :][::-1], differs[len(ends) :][::-1]
    common = np.full(len(order), cap)
    common[:1] = 0
    apart = np.flatnonzero(differs) + 1
    a, b = order[apart], order[apart - 1]
    alike = np.zeros(len(apart), np.int64)
    for size, rank in reversed(ranks):
        alike += size * (rank[np.minimum(a + alike, n - 1)] == rank[np.minimum(b + alike, n - 1)])
    common[apart] = _extend(symbols, a, b, np.minimum(alike, np.minimum(left[a], left[b])), cap)
    equal = np.flatnonzero(~differs) + 1
    common[equal] = np.minimum(left[order[equal]], cap)
    return order, common


def sort_suffixes(symbols: np.ndarray, cap: int, folder: str, held: int = _HELD) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all suffixes but the final 0s', from the largest to the smallest, in batches.

    Each comes with the length, up to ``cap``, of its common prefix with the one before.  Suffixes
    that share ``cap`` symbols stand together, in any order.  All that grows with ``symbols`` lies in
    files in ``folder``; queues keep about ``held`` tuples in memory, and so few symbols are sorted there.
    """
    if len(symbols) <= held and len(symbols) < 1 << _PLACE_BITS:
        if symbols.any():
            yield _sort_in_memory(symbols, cap)
        return
    rising = _rising(symbols, folder)
    starred = _starred(symbols, rising, folder)
    stars = _places(starred, folder)
    numbers, all_differ = _number(symbols, rising, stars, starred, cap, folder, held)
    order = Spool(folder)
    if all_differ:
        queue, top = TupleQueue(folder, held), int(numbers.max(initial=0))
        for block in _blocks(len(numbers)):
            own = np.flatnonzero(numbers[block]) + block.start
            queue.push(_pairs(top - numbers[own], own))
        while len(head := queue.head(_BLOCK)):
            order.add(_pairs(head[:, 1], np.zeros(len(head), np.uint64)))
            queue.drop(len(head))
    else:
        for own, common in sort_suffixes(numbers, cap, folder, held):
            order.add(_pairs(own, common))

    def seeds() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for block in _blocks(len(symbols)):
            ends = np.flatnonzero(symbols[block] == 0) + block.start
            yield ends, np.zeros(len(ends), np.int64)
        last = np.array([len(symbols) - 1])
        for own, common in order.backwards():
            at = stars[own]
            yield at, _extend(symbols, at, np.concatenate((last, at[:-1])), stars[own + common] - at, cap)
            last = at[-1:]

    falling = Spool(folder)
    for at, common in _induce(symbols, ~rising, seeds(), cap, 0, folder, held):
        own = ~rising[at]
        falling.add(_pairs(at[own], common[own]))
    yield from _induce(symbols, rising & (symbols > 0), falling.backwards(), cap, int(symbols.max(initial=0)), folder, held)
