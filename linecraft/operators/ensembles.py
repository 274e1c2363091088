"""Regression trees grown many at a time.

All trees of a forest, or one tree of each of many boosted models, grow together level by
level: a row of one tree is one entry of a few flat arrays. Entries are sorted by each feature
once; running sums over them find the best split of every open node. Splits are exact. Spark deals the models of a search, and the tree blocks
of a single forest, to tasks; a training table has a bounded number of rows.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np


@dataclass(frozen=True)
class Growth:
    """When nodes split, for each tree: from how many rows, into how many at least, how deep; and the penalty on leaf values."""

    split_from: np.ndarray
    child_from: np.ndarray
    depth: np.ndarray
    features: int
    penalty: float = 0.0


@dataclass
class Trees:
    """Nodes of many trees: the first ones are the roots. A node without a child is a leaf.

    Trees that have just grown also know the ``rows`` of each node and the ``leaf`` of each entry.
    """

    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    value: np.ndarray
    roots: int
    rows: np.ndarray | None = None
    leaf: np.ndarray | None = None

    def pruned(self, split_from: int) -> Trees:
        """The trees as they are if nodes of fewer rows than ``split_from`` don't split."""
        return replace(self, child=np.where(self.rows >= split_from, self.child, -1))

    def leaf_values(self, x: np.ndarray, row: np.ndarray, tree: np.ndarray) -> np.ndarray:
        """The value of the leaf that each row reaches in its tree."""
        at = tree.copy()
        moving = np.flatnonzero(self.child[at] >= 0)
        while len(moving):
            node = at[moving]
            at[moving] = self.child[node] + (x[row[moving], self.feature[node]] > self.cut[node])
            moving = moving[self.child[at[moving]] >= 0]
        return self.value[at]


@dataclass
class Entries:
    """Rows of trees, one entry for each row and tree: ``code`` has a line for each feature, ``order`` the entries by tree and code."""

    code: np.ndarray
    order: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray, row: np.ndarray, tree: np.ndarray) -> Entries:
        code = np.ascontiguousarray(x[row].T, np.int32)
        width, entry = int(x.max(initial=0)).bit_length(), len(row).bit_length()
        key = np.sort((tree.astype(np.int64) << width | code) << entry | np.arange(len(row)), axis=1)
        return cls(code, key & ((1 << entry) - 1))


def _best_cuts(code, weight, target, size, total, least, penalty):
    """For each node: gain of its best cut by one feature, and the code before the cut.

    The nodes' entries lie end to end, ``size`` of each, sorted by ``code`` within a node.
    """
    last = np.cumsum(size) - 1
    # Only the last entry of equal codes can be followed by a cut.
    end = np.empty(len(code), bool)
    np.not_equal(code[1:], code[:-1], out=end[:-1])
    end[last] = True
    ends, tail = np.flatnonzero(end), np.cumsum(end, dtype=np.int32)[last]
    head = np.append(0, tail[:-1])
    each = lambda v: np.repeat(v, tail - head)

    def left_of(v):
        sums, begin = np.cumsum(v), last - size + 1
        return sums.take(ends) - each(sums[begin] - v[begin])

    count = ends - each(last - size) if weight is None else left_of(weight)
    sum_ = left_of(target)
    right, rest, least = each(total[0]) - count, each(total[1]) - sum_, each(least)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = sum_**2 / (count + penalty) + rest**2 / (right + penalty)
    gain[(count < least) | (right < least)] = -np.inf
    best = np.maximum.reduceat(gain, head)
    won = np.flatnonzero(gain == each(best))
    return best, code[ends[won[np.searchsorted(won, head)]]]


def _best_splits(code, order, at, weight, target, total, tried, least, penalty):
    """For each node with entries in ``order``: its number, and gain, feature and cut of its best split.

    Each line of ``order`` has the entries node by node, sorted by the same line of ``code``;
    ``at`` is the node of each place. ``tried`` has the features of each node.
    """
    first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    who, size = at[first], np.diff(np.append(first, len(at)))
    total, least, tried = (total[0][who], total[1][who]), least[who], tried[who]
    gain, cut = np.full((len(order), len(who)), -np.inf), np.zeros((len(order), len(who)), np.int64)
    for f, entry in enumerate(order):
        used = (tried == f).any(axis=1)
        if not used.all():
            entry = entry.take(np.flatnonzero(np.repeat(used, size)))
        if len(entry):
            gain[f, used], cut[f, used] = _best_cuts(
                code[f].take(entry), None if weight is None else weight.take(entry), target.take(entry), size[used],
                (total[0][used], total[1][used]), least[used], penalty,
            )
    # The first of equally good splits wins, in the order in which the features are tried.
    node = np.arange(len(who))
    feature = tried[node, gain[tried.T, node].argmax(axis=0)]
    return who, gain[feature, node] - total[1] ** 2 / (total[0] + penalty), feature, cut[feature, node]


def grow(x: np.ndarray, row: np.ndarray, tree: np.ndarray, weight: np.ndarray | None, y: np.ndarray, rule: Growth, draw: np.random.Generator, entries: Entries | None = None) -> Trees:
    """Grow the trees of all entries: entry i is row ``row[i]`` of tree ``tree[i]``, ``weight[i]`` times, with target ``y[i]``.

    ``x`` has each feature as the place of its value among the feature's values. Entries are
    sorted once; after that each level deals them to the left and the right, which keeps them
    sorted. Without ``weight`` each entry counts once. ``entries`` saves the sorting when
    trees grow again on the same rows.
    """
    entries = entries or Entries.of(x, row, tree)
    order, code = entries.order, entries.code
    target = y if weight is None else weight * y
    node, owner, here = tree.copy(), np.arange(len(rule.depth)), np.arange(len(row))
    leaf, way = np.zeros(len(row), np.int64), np.zeros(len(row), np.int8)
    levels, made, depth = [], 0, 0
    while len(owner):
        at = node[here]
        total = np.bincount(at, None if weight is None else weight[here], len(owner)), np.bincount(at, target[here], len(owner))
        value = np.divide(total[1], total[0] + rule.penalty, out=np.zeros(len(owner)), where=total[0] > 0)
        leaf[here] = made + at
        split = (total[0] >= rule.split_from[owner]) & (depth < rule.depth[owner])
        feature, cut = np.zeros((2, len(owner)), np.int64)
        if split.any():
            way[here[~split[at]]] = 2
            to = way.take(order)
            order = np.concatenate([order.take(np.flatnonzero(to == side)).reshape(len(to), -1) for side in (0, 1)], axis=1)
            tried = np.tile(np.arange(x.shape[1]), (len(owner), 1))
            if rule.features < x.shape[1]:
                tried = draw.random(tried.shape).argsort(axis=1)[:, : rule.features]
            at = node[order[0]]
            who, gain, feature[who], cut[who] = _best_splits(code, order, at, weight, target, total, tried, rule.child_from[owner], rule.penalty)
            split[who] = gain > 1e-9
            way[order[0]] = 2
            here = order[0][split[at]]
        made += len(owner)
        place = np.cumsum(split) - 1
        levels.append((feature, cut, np.where(split, made + 2 * place, -1), value, total[0]))
        if not split.any():
            break
        at = node[here]
        way[here] = code[feature[at], here] > cut[at]
        node[here] = 2 * place[at] + way[here]
        owner, depth = np.repeat(owner[split], 2), depth + 1
    feature, cut, child, value, rows = (np.concatenate(part) for part in zip(*levels))
    return Trees(feature, cut, child, value, len(rule.depth), rows, leaf)


def step_below(y: np.ndarray, bits: int) -> float:
    """The power of two that lies ``bits`` bits below the largest value. Multiples of it have exact sums."""
    return 2.0 ** (np.frexp(np.abs(y).max(initial=0))[1] - bits)


#: Trees of a forest that grow together.
TREE_BLOCK = 50


def forest_block(x: np.ndarray, y: np.ndarray, trees: int, features: int, min_n: int, seed: list[int]) -> Trees:
    """Trees on rows drawn with replacement; nodes of more than ``min_n`` rows split."""
    draw, n = np.random.default_rng(seed), len(y)
    times = draw.multinomial(n, np.full(n, 1 / n), size=trees)
    tree, row = np.nonzero(times)
    same = lambda v: np.full(trees, v)
    rule = Growth(same(min_n + 1), same(1), same(np.iinfo(np.int64).max), features)
    # With exact sums equal splits tie, whichever nodes are still open.
    step = step_below(y, 30)
    return grow(x, row, tree, times[tree, row].astype(float), np.round(y / step)[row] * step, rule, draw)


#: Boosting tells targets apart to so many bits below the largest label.
STEP_BITS = 20


@dataclass
class Boosted:
    """Models boosted together: each round has one tree for each model."""

    start: np.ndarray
    rate: np.ndarray
    rounds: list[Trees]

    def predict(self, x: np.ndarray, row: np.ndarray, model: np.ndarray) -> np.ndarray:
        out = self.start[model].copy()
        for trees in self.rounds:
            out += self.rate[model] * trees.leaf_values(x, row, model)
        return out


def boost(x: np.ndarray, y: np.ndarray, row: np.ndarray, model: np.ndarray, rounds: int, depth: np.ndarray, rate: np.ndarray, min_n: np.ndarray) -> Boosted:
    """Boost one model for each setting on the rows given for it, by squared error.

    Children have ``min_n`` rows or more, and leaf values a penalty of one row.
    """
    count = np.maximum(1, np.bincount(model, minlength=len(depth)))
    start = np.bincount(model, y[row], len(depth)) / count
    rule, draw = Growth(2 * min_n, min_n, depth, x.shape[1], 1.0), np.random.default_rng(0)
    left, out, entries = y[row] - start[model], [], Entries.of(x, row, model)
    # Splits are judged on multiples of a small step. Their sums are exact, so equal splits tie
    # whatever else grows along, and a tree splits as the last one until a target moves by a step.
    step, judged = step_below(y, STEP_BITS), None
    for _ in range(rounds):
        if judged is None or np.abs(left - judged).max(initial=0) > step:
            judged = np.round(left / step) * step
            trees = grow(x, row, model, None, judged, rule, draw, entries)
            leaf, rows = trees.leaf, trees.rows
        value = np.bincount(leaf, left, len(rows)) / (rows + rule.penalty)
        left = left - rate[model] * value[leaf]
        out.append(replace(trees, value=value, rows=None, leaf=None))
    return Boosted(start, rate, out)
