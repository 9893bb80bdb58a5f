"""A small causal self-attention model over symbols, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW = 48
OVERLAP = 8
DIMS = 8
BLOCKS = PLACES = 16
_WINDOWS_AT_ONCE = 64
_OPEN = np.tril(np.ones((WINDOW, WINDOW), np.float32))
_ONES = np.ones(WINDOW, np.float32)
_SCALE = np.float32(DIMS**-0.5)


@dataclass
class AttentionModel:
    """Predicts the next symbol from the current one and from what attention reads in the earlier ones.

    A symbol is predicted in two steps, first its block of 16 and then its place in the block, so that
    few exponentials are needed for each.  ``next_block`` and ``next_place`` hold the log probability
    of both after each symbol; attention adds to them.  The ``tables`` are trained.
    """

    next_block: np.ndarray
    next_place: np.ndarray
    tables: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, pair_counts: np.ndarray, seed: int = 3) -> AttentionModel:
        """A model that knows pairs of symbols only; pairs are smoothed with the symbols' own counts."""
        random, symbols = np.random.default_rng(seed), len(pair_counts)
        own = (pair_counts.sum(axis=0) + 0.5) / (pair_counts.sum() + 0.5 * symbols)
        chances = np.full((symbols, BLOCKS * PLACES), 1e-9)
        chances[:, :symbols] = (pair_counts + 5 * own) / (pair_counts.sum(axis=1, keepdims=True) + 5)
        chances = chances.reshape(symbols, BLOCKS, PLACES)
        blocks = chances.sum(axis=2)
        shapes = {"query": (symbols, DIMS), "key": (symbols, DIMS), "value": (symbols, DIMS), "query_place": (WINDOW, DIMS), "key_place": (WINDOW, DIMS)}
        tables = {name: random.normal(0, 0.3, shape).astype(np.float32) for name, shape in shapes.items()}
        tables |= {"to_block": np.zeros((DIMS, BLOCKS), np.float32), "to_place": np.zeros((BLOCKS, DIMS, PLACES), np.float32)}
        return cls(np.log(blocks / blocks.sum(axis=1, keepdims=True)).astype(np.float32), np.log(chances / blocks[:, :, None]).astype(np.float32), tables)

    def _read(self, given: np.ndarray) -> tuple[np.ndarray, ...]:
        """Queries, keys, values, attention weights and what they read, for windows of symbols."""
        t = self.tables
        query = (t["query"] * _SCALE).take(given, axis=0) + t["query_place"] * _SCALE
        key = t["key"].take(given, axis=0) + t["key_place"]
        value = t["value"].take(given, axis=0)
        weights = query @ key.transpose(0, 2, 1)
        np.exp(weights, out=weights)
        weights *= _OPEN
        total = (weights @ _ONES)[:, :, None]
        return query, key, value, weights, total, weights @ value / total

    def _predict(self, given: np.ndarray, wanted: np.ndarray, read: np.ndarray) -> tuple:
        """Scores of all blocks and of the places in the wanted one, as exponentials, and the wanted ones' log probability.

        Places are worked out block by block, in the order that is returned, with each block's slice of
        it and what was read there.
        """
        block = wanted // PLACES
        order = np.argsort(block, kind="stable")
        edges = np.searchsorted(block[order], np.arange(BLOCKS + 1))
        parts = [slice(start, end) for start, end in zip(edges[:-1], edges[1:], strict=True)]
        blocks = read @ self.tables["to_block"] + self.next_block.take(given, axis=0)
        own = blocks[np.arange(len(wanted)), block]
        sorted_read = read.take(order, axis=0)
        places = self.next_place.reshape(-1, PLACES).take(given[order].astype(np.int64) * BLOCKS + block[order], axis=0)
        for part, table in zip(parts, self.tables["to_place"], strict=True):
            places[part] += sorted_read[part] @ table
        own[order] += places[np.arange(len(order)), wanted[order] % PLACES]
        np.exp(blocks, out=blocks)
        np.exp(places, out=places)
        own -= np.log(blocks @ _ONES[:BLOCKS])
        own[order] -= np.log(places @ _ONES[:PLACES])
        return blocks, places, own, order, parts, sorted_read

    def log_probabilities(self, windows: np.ndarray, counted: np.ndarray | None = None) -> np.ndarray:
        """For rows of ``WINDOW + 1`` symbols, the natural log probability of each but the first, given those before.

        Those that are not ``counted``, if it is given, are 0.
        """
        found = np.zeros((len(windows), WINDOW), np.float32)
        for at in range(0, len(windows), _WINDOWS_AT_ONCE):
            part, own = windows[at : at + _WINDOWS_AT_ONCE], found[at : at + _WINDOWS_AT_ONCE].reshape(-1)
            given, wanted, asked = part[:, :-1], part[:, 1:].ravel(), _places(part, counted, slice(at, at + _WINDOWS_AT_ONCE))
            read = self._read(given)[-1].reshape(-1, DIMS)
            own[asked] = self._predict(given.ravel()[asked], wanted[asked], read.take(asked, axis=0))[2]
        return found

    def train(self, windows: np.ndarray, rate: float, seed: int, counted: np.ndarray | None = None) -> None:
        """One pass of gradient steps over ``windows``, with rates that fall for each parameter as it is changed.

        Predictions that are not ``counted``, if it is given, teach nothing.
        """
        t, symbols = self.tables, len(self.next_block)
        squares = {name: np.full_like(table, 1e-6) for name, table in t.items()}
        order = np.random.default_rng(seed).permutation(len(windows))
        for at in range(0, len(order), _WINDOWS_AT_ONCE):
            part = windows[order[at : at + _WINDOWS_AT_ONCE]]
            given, size = part[:, :-1], part[:, 1:].size
            query, key, value, weights, total, read = self._read(given)
            asked = _places(part, counted, order[at : at + _WINDOWS_AT_ONCE])
            wanted, flat, each = part[:, 1:].ravel()[asked], read.reshape(-1, DIMS).take(asked, axis=0), np.arange(len(asked))
            blocks, places, _, by_block, parts, sorted_read = self._predict(given.ravel()[asked], wanted, flat)
            blocks /= (blocks @ _ONES[:BLOCKS])[:, None]
            places /= (places @ _ONES[:PLACES])[:, None]
            blocks[each, wanted // PLACES] -= 1
            places[each, wanted[by_block] % PLACES] -= 1
            from_places, to_place = np.empty_like(flat), np.empty_like(t["to_place"])
            for own, table, slope in zip(parts, t["to_place"], to_place, strict=True):
                from_places[own] = places[own] @ table.T
                slope[:] = sorted_read[own].T @ places[own]
            to_flat = blocks @ t["to_block"].T
            to_flat[by_block] += from_places
            to_read = np.zeros((size, DIMS), np.float32)
            to_read[asked] = to_flat
            to_read = to_read.reshape(read.shape) / (total * np.float32(size))  # the weights are not yet divided by their total
            to_scores = to_read @ value.transpose(0, 2, 1)
            to_scores -= ((to_read * read) @ _ONES[:DIMS])[:, :, None]  # what the weights' changes have in common
            to_scores *= weights
            to_query, to_key, to_value = to_scores @ key * _SCALE, to_scores.transpose(0, 2, 1) @ query, weights.transpose(0, 2, 1) @ to_read
            cells = (given.reshape(-1, 1) * np.int64(DIMS) + np.arange(DIMS)).ravel()
            by_symbol = {"query": to_query, "key": to_key, "value": to_value}
            slopes = {name: np.bincount(cells, slope.ravel(), symbols * DIMS).reshape(-1, DIMS).astype(np.float32) for name, slope in by_symbol.items()}
            slopes |= {"query_place": to_query.sum(axis=0), "key_place": to_key.sum(axis=0), "to_block": flat.T @ blocks / size, "to_place": to_place / size}
            for name, slope in slopes.items():
                squares[name] += slope**2
                t[name] -= np.float32(rate) * slope / np.sqrt(squares[name])


def _places(part: np.ndarray, counted: np.ndarray | None, rows: slice | np.ndarray) -> np.ndarray:
    """Which predictions in a ``part`` of windows, the ``rows`` of all, are asked for."""
    return np.arange(len(part) * WINDOW) if counted is None else np.flatnonzero(counted[rows])


def count_windows(size: int | np.ndarray) -> int | np.ndarray:
    """How many windows ``cut_windows`` makes of so many symbols."""
    return -(-np.maximum(1, size - 1 - OVERLAP) // (WINDOW - OVERLAP))


def cut_windows(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over a text's symbols, and which of their predictions count, so that each symbol but the first counts once.

    From the second window on, the first ``OVERLAP`` symbols are there to be read only.
    """
    return cut_texts(symbols, np.array([0, len(symbols)]))[:2]


def cut_texts(symbols: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What ``cut_windows`` makes of each text between two ``edges``, and the text of each window."""
    made = count_windows(np.diff(edges))
    text = np.repeat(np.arange(len(made)), made)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(made) - made, made)
    places = (edges[text] + turn * (WINDOW - OVERLAP))[:, None] + np.arange(WINDOW + 1)
    last = edges[text + 1][:, None] - 1
    counted = places[:, 1:] <= last
    counted[turn > 0, :OVERLAP] = False
    return symbols[np.minimum(places, last)], counted, text
