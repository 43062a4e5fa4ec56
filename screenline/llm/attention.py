"""A small causal self-attention model over subword ids, trained and applied with numpy.

One attention layer reads a window of pieces and predicts the next piece in three steps: its group,
its class within the group, both by softmax, and its share of the class, which comes from counts.
The probabilities of all pieces therefore sum to one, while a step costs as much as there are groups
and classes in a group.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

WINDOW = 32          # pieces that a prediction sees at most, with itself
STRIDE = 24          # pieces that each further window scores
WIDTH = 16
GROUPS = 32          # of pieces, and classes in each group
SIGNS = 24           # random directions that tell which ids come before an id
BATCH = 48           # windows per training step, at least


def tally(flat: np.ndarray, size: int) -> np.ndarray:
    """``size`` rows: how often each id occurs in ``flat``, and the sums of random signs of the ids before it.

    Tallies of several sequences add up to that of all.
    """
    signs = np.random.default_rng(3).normal(size=(size, SIGNS))
    out = np.empty((size, 1 + SIGNS))
    out[:, 0] = np.bincount(flat, minlength=size)
    for k in range(SIGNS):
        out[:, 1 + k] = np.bincount(flat[1:], signs[flat[:-1], k], size)
    return out


def _halved(ids: np.ndarray, count: np.ndarray, before: np.ndarray) -> list[np.ndarray]:
    """``ids`` in up to ``GROUPS`` parts: the heaviest is split along its widest direction until there are enough."""
    parts = [(-count[ids].sum(), 0, ids)]
    done = []
    while parts and len(parts) + len(done) < GROUPS:
        top = heapq.heappop(parts)[2]
        if len(top) < 2:
            done.append(top)
            continue
        centred = before[top] - before[top].mean(0)
        order = top[np.argsort(centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1], kind="stable")]
        weight = np.cumsum(count[order] + 1e-3)
        cut = min(max(int(np.searchsorted(weight, weight[-1] / 2)), 1), len(order) - 1)
        for part in (order[:cut], order[cut:]):
            heapq.heappush(parts, (-count[part].sum(), int(part[0]), part))
    return done + [part for _, _, part in parts]


def classes(tallied: np.ndarray) -> np.ndarray:
    """A class for each tallied id, ``GROUPS`` to a group: ids that follow similar ids, in parts of similar weight."""
    count = tallied[:, 0]
    before = tallied[:, 1:] / np.sqrt(count + 1)[:, None]
    out = np.zeros(len(tallied), np.int64)
    for i, group in enumerate(_halved(np.arange(len(tallied)), count, before)):
        for j, part in enumerate(_halved(group, count, before)):
            out[part] = i * GROUPS + j
    return out


@dataclass
class Model:
    """Weights, each piece's class and its log probability within the class. The last id is the end, which also opens a text."""

    weights: list[np.ndarray]       # pieces, places, query, key, value, out, groups, group bias, classes by group, class bias
    group: np.ndarray
    within: np.ndarray

    @property
    def end(self) -> int:
        return len(self.group) - 1


SAFE = 60.0          # exponentials of logits within these bounds neither overflow nor vanish in 32 bits


def _softmax(x: np.ndarray, visible: np.ndarray | None = None) -> np.ndarray:
    """``x`` becomes its softmax over the last axis, zero where not ``visible``; returns the logarithms of what it was divided by."""
    top = np.float32(0)
    if x.size and max(x.max(), -x.min()) > SAFE:
        if visible is not None:
            x[np.broadcast_to(visible == 0, x.shape)] = -np.inf
        top = x.max(-1, keepdims=True)
        x -= top
    np.exp(x, x)
    if visible is not None:
        x *= visible
    total = (x.reshape(-1, x.shape[-1]) @ np.ones(x.shape[-1], np.float32)).reshape(*x.shape[:-1], 1)
    x /= total
    return top + np.log(total)


def _times(x: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """``x @ matrix`` as one product of two matrices."""
    return (x.reshape(-1, x.shape[-1]) @ matrix).reshape(*x.shape[:-1], -1)


def _attend(weights: list[np.ndarray], seen: np.ndarray):
    """The layer's inner values and, last, what it knows at each place of the windows ``seen``."""
    pieces, places, query, key, value, out = weights[:6]
    x = pieces[seen] + places[: seen.shape[1]]
    q, k, v = _times(x, query / np.float32(np.sqrt(WIDTH))), _times(x, key), _times(x, value)
    weight = q @ k.transpose(0, 2, 1)
    _softmax(weight, np.tri(seen.shape[1], dtype=np.float32))
    mixed = weight @ v
    return x, q, k, v, weight, mixed, x + _times(mixed, out)


def _by_group(then: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """The order that sorts classes by group, and each present group with its range in that order."""
    group = (then // GROUPS).astype(np.uint8)
    ends = np.cumsum(np.bincount(group, minlength=GROUPS)).tolist()
    return np.argsort(group, kind="stable"), [(g, a, b) for g, (a, b) in enumerate(zip([0, *ends], ends)) if b > a]


def _class_logits(h: np.ndarray, parts: list[tuple[int, int, int]], head: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """For rows sorted by group the logits of the classes in their group."""
    logit = np.empty((len(h), GROUPS), np.float32)
    for g, a, b in parts:
        np.matmul(h[a:b], head[g], out=logit[a:b])
        logit[a:b] += bias[g]
    return logit


def untrained(tallied: np.ndarray, seed: int = 9) -> Model:
    """A model with classes and probabilities within them from a tally, and random weights."""
    rng = np.random.default_rng(seed)
    size = len(tallied)
    group = classes(tallied) if tallied[:, 0].sum() > 1 else np.arange(size) % GROUPS ** 2
    count = tallied[:, 0] + 0.1
    share = np.bincount(group, count, GROUPS ** 2)
    init = lambda *shape: rng.normal(0, 0.2, shape).astype(np.float32)
    # A class without pieces has next to no probability, before and after training.
    bias = lambda x: np.where(x > 0, np.log(np.maximum(x, 1e-9)), -SAFE / 2).astype(np.float32)
    by_group = share.reshape(GROUPS, GROUPS)
    weights = [init(size, WIDTH), init(WINDOW, WIDTH), *(init(WIDTH, WIDTH) for _ in range(4)), init(WIDTH, GROUPS), bias(by_group.sum(1) / share.sum()),
               init(GROUPS, WIDTH, GROUPS), bias(by_group / np.maximum(by_group.sum(1, keepdims=True), 1e-9))]
    return Model(weights, group, np.log(count / share[group]))


def _distinct(ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct ``ids``, all below ``size``, and the place of each id among them."""
    present = np.zeros(size, np.int64)
    present[ids] = 1
    return np.flatnonzero(present), (np.cumsum(present) - 1)[ids]


def _step(weights: list[np.ndarray], seen: np.ndarray, then: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct ids in ``seen`` and the gradients of all weights, those of the pieces for these ids only."""
    pieces, places, query, key, value, out, head, bias, inner, inner_bias = weights
    x, q, k, v, weight, mixed, h = _attend(weights, seen)
    flat = lambda a: a.reshape(-1, a.shape[-1])
    n, then, scale = then.size, then.reshape(-1), np.float32(np.sqrt(WIDTH))
    h = flat(h)
    p = h @ head + bias
    _softmax(p)
    p[np.arange(n), then // GROUPS] -= 1
    p /= n
    order, parts = _by_group(then)
    sorted_h = h[order]
    c = _class_logits(sorted_h, parts, inner, inner_bias)
    _softmax(c)
    c[np.arange(n), then[order] % GROUPS] -= 1
    c /= n
    dinner, dinner_bias, back = np.zeros_like(inner), np.zeros_like(inner_bias), np.empty_like(h)
    for g, a, b in parts:
        dinner[g], dinner_bias[g] = sorted_h[a:b].T @ c[a:b], c[a:b].sum(0)
        back[order[a:b]] = c[a:b] @ inner[g].T
    dh = (p @ head.T + back).reshape(x.shape)
    dmixed = _times(dh, out.T)
    dscore = dmixed @ v.transpose(0, 2, 1)
    dscore -= np.einsum("bij,bij->bi", dscore, weight)[..., None]
    dscore *= weight
    dq, dk, dv = dscore @ k / scale, dscore.transpose(0, 2, 1) @ q, weight.transpose(0, 2, 1) @ dmixed
    dx = dh + _times(dq, query.T) + _times(dk, key.T) + _times(dv, value.T)
    ids, at = _distinct(seen.reshape(-1), len(pieces))
    dpieces = np.stack([np.bincount(at, column, len(ids)) for column in flat(dx).T], 1).astype(np.float32)
    return ids, [dpieces, dx.sum(0), flat(x).T @ flat(dq), flat(x).T @ flat(dk), flat(x).T @ flat(dv), flat(mixed).T @ flat(dh), h.T @ p, p.sum(0),
                 dinner, dinner_bias]


def descend(model: Model, batches: Iterable[np.ndarray]) -> int:
    """Trains the weights in place, a step for each batch of rows of ``WINDOW + 1`` ids; returns the number of steps.

    Steps are scaled by running means of the gradients and their squares; a piece's means and
    weights change only in steps that see it.
    """
    weights, t = model.weights, 0
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for t, rows in enumerate(batches, 1):
        ids, grads = _step(weights, rows[:, :-1], model.group[rows[:, 1:]])
        for w, g, m, s, at in zip(weights, grads, first, second, [ids] + [slice(None)] * (len(weights) - 1)):
            mean, square = m[at], s[at]
            mean = mean + np.float32(0.1) * (g - mean)
            square = square + np.float32(0.01) * (g * g - square)
            m[at], s[at] = mean, square
            w[at] -= np.float32(0.01 / (1 - 0.9 ** t)) * mean / (np.sqrt(square / np.float32(1 - 0.99 ** t)) + np.float32(1e-8))
    return t


def train(flat: np.ndarray, size: int, steps: int = 1200, seed: int = 9) -> Model:
    """A model from one sequence of ids below ``size - 1``, texts separated by ``size - 1``."""
    rng = np.random.default_rng(seed)
    model = untrained(tally(flat, size))
    descend(model, (flat[rng.integers(0, len(flat) - WINDOW, BATCH)[:, None] + np.arange(WINDOW + 1)] for _ in range(steps)))
    return model


def log_probabilities(model: Model, starts: np.ndarray, ids: np.ndarray, batch: int = 256) -> np.ndarray:
    """The natural log probability of each text ``ids[starts[i]:starts[i + 1]]`` followed by the end.

    Texts are cut into overlapping windows. The first scores all its pieces, every further one the
    last ``STRIDE``, so each piece is scored once.
    """
    n = np.diff(starts) + 1
    # Every text is opened and closed by the end id: piece j of a text is predicted from those before it.
    line = np.full(len(ids) + 2 * len(n), model.end, np.int64)
    line[np.arange(len(ids)) + np.repeat(2 * np.arange(len(n)) + 1, np.diff(starts))] = ids
    opens = starts[:-1] + 2 * np.arange(len(n))
    cuts = 1 + np.maximum(0, -(-(n - WINDOW) // STRIDE))
    text = np.repeat(np.arange(len(n)), cuts)
    order = np.arange(len(text)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
    # The last window ends with its text, so none but those of short texts has room to spare.
    begin = np.minimum(order * STRIDE, np.maximum(0, n[text] - WINDOW))
    fresh = np.where(order > 0, (order - 1) * STRIDE + WINDOW, 0)
    total = np.zeros(len(n))
    place = np.arange(WINDOW)
    head, bias, inner, inner_bias = model.weights[6:]
    for a in range(0, len(text), batch):
        t, at = text[a:a + batch], begin[a:a + batch, None] + place
        inside = (at < n[t][:, None]) & (at >= fresh[a:a + batch, None])
        here = np.minimum(opens[t][:, None] + at, len(line) - 2)
        next_id = line[here[inside] + 1]
        order, parts = _by_group(model.group[next_id])
        next_id = next_id[order]
        h = _attend(model.weights, line[here])[-1][inside][order]
        found = model.within[next_id]
        for logit, then in ((h @ head + bias, model.group[next_id] // GROUPS),
                            (_class_logits(h, parts, inner, inner_bias), model.group[next_id] % GROUPS)):
            found += logit[np.arange(len(then)), then]
            found -= _softmax(logit)[:, 0]
        total += np.bincount(np.broadcast_to(t[:, None], inside.shape)[inside][order], found, len(n))
    return total
