"""A small causal self-attention model in numpy.

It predicts the class of the next subword from those before it; within a
class, subwords follow the corpus's counts of what comes after the last one.
One attention head, a residual connection and a linear output keep scoring a
few hundred nanoseconds a token.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

CLASSES, INPUTS, WIDTH, WINDOW, CONTEXT = 16, 1024, 16, 32, 8
_SHAPES = {"embed": (INPUTS, WIDTH), "place": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
           "value": (WIDTH, WIDTH), "mix": (WIDTH, WIDTH), "out": (WIDTH, CLASSES), "bias": (CLASSES,)}
_ENDS = np.cumsum([int(np.prod(shape)) for shape in _SHAPES.values()]).tolist()
_PAST = np.tri(WINDOW, dtype=np.float32)
#: Taken off each pair's count, for pairs that the corpus lacks.
DISCOUNT = 0.75


@dataclass(frozen=True)
class Subwords:
    """What the corpus's counts say of each id: its class, its model input and its log probability within the class."""

    class_of: np.ndarray
    input_of: np.ndarray
    log_within: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Subwords:
        """Classes of about equal weight, by falling count; the commonest ids have an input of their own."""
        smoothed = counts + 1.0
        order = np.argsort(-smoothed, kind="stable")
        before = np.cumsum(smoothed[order]) - smoothed[order]
        class_of = np.empty(len(counts), np.int64)
        class_of[order] = np.minimum(before / smoothed.sum() * CLASSES, CLASSES - 1)
        class_of = np.unique(class_of, return_inverse=True)[1]
        input_of = class_of + INPUTS - CLASSES
        own = order[:INPUTS - CLASSES]
        input_of[own] = np.arange(len(own))
        return cls(class_of.astype(np.int16), input_of.astype(np.int16), np.log(smoothed / np.bincount(class_of, smoothed)[class_of]))


@dataclass(frozen=True)
class Followers:
    """Log probability of an id within its class after the id before it, by absolute discounting of counted pairs.

    ``keys`` (id before times the vocabulary's size, plus id) are sorted;
    pairs that aren't there take ``log_rest`` of the id before and the class.
    ``slots`` holds the place of the commonest key of each hash.
    """

    keys: np.ndarray
    slots: np.ndarray
    log_known: np.ndarray
    log_rest: np.ndarray

    @classmethod
    def from_counts(cls, subwords: Subwords, keys: np.ndarray, counts: np.ndarray, totals: np.ndarray | None = None,
                    distinct: np.ndarray | None = None) -> Followers:
        """From these pairs; ``totals`` and ``distinct`` count all pairs of each of ``pair_groups``, if there are more."""
        if totals is None:
            group, groups = pair_groups(subwords, keys), len(subwords.class_of) * CLASSES
            totals, distinct = np.bincount(group, counts, groups), np.bincount(group, minlength=groups)
        rest = np.where(totals > 0, DISCOUNT * distinct / np.maximum(totals, 1), 1)
        known = pair_chances(subwords, keys, counts, totals, rest)
        slots = np.zeros(1 << max(1, 4 * len(keys)).bit_length(), np.int32)
        order = np.argsort(counts, kind="stable")
        slots[_slot(keys[order], len(slots))] = order
        return cls(keys, slots, np.log(known), np.log(rest).astype(np.float32))

    def log_within(self, subwords: Subwords, ids: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """For each of a document's ids; and the keys of its pairs that aren't in ``keys``."""
        before = np.append(end_id, ids[:-1]).astype(np.int64)
        pairs = before * len(subwords.class_of) + ids
        rest = subwords.log_within[ids] + self.log_rest[before * CLASSES + subwords.class_of[ids]]
        if not len(self.keys):
            return rest, pairs
        at, known = self._places(pairs)
        return np.where(known, self.log_known[at], rest), pairs[~known]

    def _places(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = self.slots[_slot(pairs, len(self.slots))]
        known = self.keys[at] == pairs
        others = np.flatnonzero(~known)
        at[others] = np.minimum(np.searchsorted(self.keys, pairs[others]), len(self.keys) - 1)
        known[others] = self.keys[at[others]] == pairs[others]
        return at, known


def pair_groups(subwords: Subwords, keys: np.ndarray) -> np.ndarray:
    """Number of each pair's group: those with the same id before and the same class after it."""
    before, following = np.divmod(keys, len(subwords.class_of))
    return before * CLASSES + subwords.class_of[following]


def pair_chances(subwords: Subwords, keys: np.ndarray, counts: np.ndarray, totals: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Probability of each counted pair's second id within its class, from its groups' totals and shares left for other pairs."""
    group = pair_groups(subwords, keys)
    return (counts - DISCOUNT) / totals[group] + rest[group] * np.exp(subwords.log_within[keys % len(subwords.class_of)])


def _slot(keys: np.ndarray, slots: int) -> np.ndarray:
    return keys * 0x9E3779B97F4A7C1 >> 20 & slots - 1


def initial(subwords: Subwords, counts: np.ndarray) -> dict[str, np.ndarray]:
    """Parameters before training; they predict the classes' overall shares."""
    random = np.random.default_rng(11)
    start = {name: random.normal(0, 0.1, shape).astype(np.float32) for name, shape in _SHAPES.items()}
    share = np.bincount(subwords.class_of, counts + 1.0, CLASSES)
    return start | {"bias": np.log(np.maximum(share, 1e-9) / share.sum()).astype(np.float32)}


def flat(weights: dict[str, np.ndarray]) -> np.ndarray:
    """All parameters in one vector."""
    return np.concatenate([weights[name].ravel() for name in _SHAPES])


def shaped(vector: np.ndarray) -> dict[str, np.ndarray]:
    """Parameters from the vector that ``flat`` makes."""
    vector = vector.astype(np.float32)
    return {name: vector[start:end].reshape(shape) for (name, shape), start, end in zip(_SHAPES.items(), [0, *_ENDS], _ENDS)}


def _joined(w: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The linear steps between two places' states: how they match, and what one gives the other."""
    return w["query"] @ w["key"].T / np.float32(np.sqrt(WIDTH)), w["value"] @ w["mix"]


def _by_window(array: np.ndarray, places: int = WINDOW) -> np.ndarray:
    """A view of features by places as windows of features by places."""
    return array.reshape(len(array), -1, places).transpose(1, 0, 2)


def _turned(array: np.ndarray) -> np.ndarray:
    """Windows with their rows as columns, copied: small products of transposed views are slow."""
    return np.ascontiguousarray(array.transpose(0, 2, 1))


def _forward(w: dict[str, np.ndarray], inputs: np.ndarray, first: int = 0) -> tuple[np.ndarray, ...]:
    """The model's steps, a column per place, and log probabilities of the classes at each window's places from ``first`` on."""
    match, give = _joined(w)
    # A last row of ones sums the weights in the same product.
    x = np.ones((WIDTH + 1, inputs.size), w["embed"].dtype)
    x[:WIDTH] = w["embed"].take(inputs.ravel(), axis=0).T
    states = x[:WIDTH].reshape(WIDTH, -1, WINDOW)
    states += np.ascontiguousarray(w["place"].T)[:, None]
    own = states[..., first:].reshape(WIDTH, -1)
    asked = match.T @ own
    # Rows are the places seen, columns those that look.
    weights = _by_window(x[:WIDTH]).transpose(0, 2, 1) @ _by_window(asked, WINDOW - first)
    np.exp(np.clip(weights, -80, 80, out=weights), out=weights)
    weights *= np.ascontiguousarray(_PAST[first:].T)
    seen = np.empty((WIDTH + 1, own.shape[1]), x.dtype)
    np.matmul(_by_window(x), weights, out=_by_window(seen, WINDOW - first))
    total = seen[WIDTH]
    seen = seen[:WIDTH] / total
    state = give.T @ seen
    state += own
    logits = w["out"].T @ state
    logits += w["bias"][:, None]
    np.clip(logits, -80, 80, out=logits)
    logits -= np.log(np.exp(logits).sum(axis=0))
    return x, own, asked, weights, total, seen, state, _by_window(logits, WINDOW - first).transpose(0, 2, 1)


def gradients(w: dict[str, np.ndarray], inputs: np.ndarray, classes: np.ndarray, used: np.ndarray) -> dict[str, np.ndarray]:
    """Slopes of the mean log loss over the ``used`` places of windows (rows of ``WINDOW`` inputs)."""
    # Only a document's first window has scored places before CONTEXT.
    first = 0 if used[:, :CONTEXT].any() else CONTEXT
    x, own, asked, weights, total, seen, state, log_chance = _forward(w, inputs, first)
    match, give = _joined(w)
    error = np.exp(log_chance.transpose(2, 0, 1).reshape(CLASSES, -1))
    error.ravel()[classes[:, first:].ravel() * np.int64(error.shape[1]) + np.arange(error.shape[1])] -= 1
    error *= used[:, first:].ravel() / np.float32(max(1, used.sum()))
    d_state = w["out"] @ error
    d_seen = np.empty((WIDTH + 1, len(total)), x.dtype)
    np.divide(give @ d_state, total, out=d_seen[:WIDTH])
    np.negative((d_seen[:WIDTH] * seen).sum(axis=0), out=d_seen[WIDTH])
    d_scores = _by_window(x).transpose(0, 2, 1) @ _by_window(d_seen, WINDOW - first)
    d_scores *= weights
    d_asked = np.empty_like(asked)
    np.matmul(_by_window(x[:WIDTH]), d_scores, out=_by_window(d_asked, WINDOW - first))
    d_windows = d_scores @ _turned(_by_window(asked, WINDOW - first))
    d_windows += weights @ _turned(_by_window(d_seen[:WIDTH], WINDOW - first))
    d_x = np.ascontiguousarray(d_windows.reshape(-1, WIDTH).T)
    d_match, d_give = own @ d_asked.T / np.float32(np.sqrt(WIDTH)), seen @ d_state.T
    d_state += match @ d_asked
    d_x.reshape(WIDTH, -1, WINDOW)[..., first:] += d_state.reshape(WIDTH, -1, WINDOW - first)
    d_embed, places = np.empty((WIDTH, INPUTS), x.dtype), inputs.ravel().astype(np.int64)
    for row, slopes in zip(d_embed, d_x):
        row[:] = np.bincount(places, slopes, INPUTS)
    return {"embed": d_embed.T, "place": d_x.reshape(WIDTH, -1, WINDOW).sum(axis=1).T, "query": d_match @ w["key"], "key": d_match.T @ w["query"],
            "value": d_give @ w["mix"].T, "mix": w["value"].T @ d_give, "out": state @ error.T, "bias": error.sum(axis=1)}


def windows(subwords: Subwords, id_lists: list[np.ndarray], end_id: int) -> tuple[np.ndarray, ...]:
    """Overlapping windows over documents' ids: inputs, classes, which places are scored, and each window's document.

    Every id is scored in one window, with at least ``CONTEXT`` ids before it
    in view if the document has as many.  ``end_id`` stands before a document.
    """
    step = WINDOW - CONTEXT
    lengths = np.array([len(ids) for ids in id_lists])
    rows = np.maximum(1, -(-(lengths - CONTEXT) // step))
    ends = np.cumsum(rows * step + CONTEXT + 1)
    begins = ends - (rows * step + CONTEXT + 1)
    padded = np.full(ends[-1], end_id)
    for begin, ids in zip(begins.tolist(), id_lists):
        padded[begin + 1:begin + 1 + len(ids)] = ids
    owner = np.repeat(np.arange(len(rows)), rows)
    before = (np.arange(len(owner)) - np.repeat(np.cumsum(rows) - rows, rows)) * step
    starts = begins[owner] + before
    used = np.arange(WINDOW) < (lengths[owner] - before)[:, None]
    used[before > 0, :CONTEXT] = False
    return (sliding_window_view(subwords.input_of[padded], WINDOW)[starts], sliding_window_view(subwords.class_of[padded], WINDOW)[starts + 1],
            used, owner)


def train_on(vector: np.ndarray, subwords: Subwords, id_lists: list[np.ndarray], end_id: int, rate: float = 0.01) -> np.ndarray:
    """Parameters after one pass over the documents with Adam."""
    vector = vector.astype(np.float32)
    inputs, classes, used, _ = windows(subwords, id_lists, end_id)
    order = np.random.default_rng(len(inputs)).permutation(len(inputs))
    mean, square = np.zeros((2, len(vector)), np.float32)
    for step, start in enumerate(range(0, len(order), 64), 1):
        rows = order[start:start + 64]
        slope = flat(gradients(shaped(vector), inputs[rows], classes[rows], used[rows]))
        mean *= 0.9
        mean += 0.1 * slope
        square *= 0.99
        slope *= slope
        slope *= 0.01
        square += slope
        np.sqrt(square, out=slope)
        slope += 1e-8 * math.sqrt(1 - 0.99**step)
        np.divide(mean, slope, out=slope)
        slope *= rate * math.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        vector -= slope
    return vector


def class_scores(w: dict[str, np.ndarray], inputs: np.ndarray, classes: np.ndarray, first: int = 0) -> np.ndarray:
    """Log probability of the class at each place of windows, from the place ``first`` on."""
    match, give = _joined(w)
    x = np.ones((*inputs.shape, WIDTH + 1), np.float32)
    x[..., :WIDTH] = w["embed"].take(inputs, axis=0) + w["place"]
    states = np.ascontiguousarray(x[:, first:, :WIDTH])
    weights = (states.reshape(-1, WIDTH) @ match).reshape(states.shape) @ np.ascontiguousarray(x[..., :WIDTH].transpose(0, 2, 1))
    np.exp(np.clip(weights, -80, 80, out=weights), out=weights)
    weights *= _PAST[first:]
    seen = (weights @ x).reshape(-1, WIDTH + 1)
    # The last column sums the weights.
    logits = states.reshape(-1, WIDTH) @ w["out"] + seen[:, :WIDTH] @ (give @ w["out"]) / seen[:, WIDTH:] + w["bias"]
    np.clip(logits, -80, 80, out=logits)
    found = logits[np.arange(len(logits)), classes[:, first:].ravel()]
    return (found - np.log(np.exp(logits, out=logits) @ np.ones(CLASSES, np.float32))).reshape(len(inputs), -1)


def log_probabilities(w: dict[str, np.ndarray], subwords: Subwords, followers: Followers, id_lists: list[np.ndarray],
                      end_id: int, missing: list[np.ndarray] | None = None) -> np.ndarray:
    """Natural log probability of each document's ids.

    ``missing``, if given, gets the keys of each document's pairs that ``followers`` lacks.
    """
    inputs, classes, used, owner = windows(subwords, id_lists, end_id)
    total = np.zeros(len(id_lists))
    for number, ids in enumerate(id_lists):
        within, lacking = followers.log_within(subwords, ids, end_id)
        total[number] = within.sum()
        if missing is not None:
            missing.append(lacking)
    # Only a document's first window has scored places before CONTEXT.
    for chosen, first in ((np.flatnonzero(used[:, 0]), 0), (np.flatnonzero(~used[:, 0]), CONTEXT)):
        for start in range(0, len(chosen), 64):
            rows = chosen[start:start + 64]
            found = class_scores(w, inputs[rows], classes[rows], first)
            total += np.bincount(owner[rows], np.where(used[rows, first:], found, 0).sum(axis=1), len(total))
    return total
