"""Boosted decision trees for a yes-or-no label, trained by second-order gradient steps on binned features.

Feature values are replaced once by the numbers of their quantile bins, with bin 0 for missing values. A tree grows level
by level: the rows' gradients are added up by node, feature and bin, and each node is split where the loss falls most. A
split also learns to which side missing values go. Gradients are rounded to whole numbers before they are added,
so sums, and with them the trees, don't depend on how rows are spread over tasks.

Training goes on from one round to the next, and several models over the same rows (such as those of a
cross-validation) are trained together. There are two ways, which give the same trees:

- Rows that exceed ``ALONE_BYTES`` stay spread out, in the executors' memory and ready for counting. Each pass over them adds up
  one level of the current trees of all models.
- Fewer rows are sent to one task for each model, which trains it without further exchange.
"""

from __future__ import annotations

import pickle
from collections.abc import Generator, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from math import isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators.quantiles import exact_quantiles, feature_values

#: Binned rows up to this size are trained on by one task for each model.
ALONE_BYTES = 16 << 20
#: Rounds after which validation rows are ranked, and the scores of spread-out rows are derived from all trees again.
_ROUNDS_A_STATE = 25
#: Spread-out rows are counted in blocks of about this many.
_ROWS_A_BLOCK = 1 << 17
#: Sums are handed on in this many parts for each model.
_PARTS = 8
#: Held-out rows are ranked in ranges, one for each so many rows, whose borders come from about so many rows a range.
_ROWS_A_RANGE, _BORDER_ROWS = 1 << 18, 1 << 10
#: Features are counted together while their bins have no more combinations than this.
_COMBINATIONS = 5000
_UNIT = float(1 << 20)


@dataclass(frozen=True)
class BoostParams:
    """Settings of the trees. A node needs ``min_child_weight`` of second derivatives on both sides to be split."""

    max_depth: int = 4
    step_size: float = 0.05
    subsample: float = 0.7
    feature_subset: float = 0.7
    seed: int = 1337
    max_bins: int = 64
    min_child_weight: float = 1.0
    l2: float = 1.0


@dataclass(frozen=True)
class Fit:
    """A model to train. Rows with bit ``held_out`` of their ``valid`` column are left out and rank the rounds; training stops
    ``patience`` rounds after the best one. ``columns`` are the features to use; None means all.

    A model that ``follows`` gets as many rounds as the passes for the other models give it, perhaps none.
    """

    max_rounds: int
    held_out: int | None = None
    patience: int | None = None
    columns: tuple[int, ...] | None = None
    follows: bool = False


@dataclass
class Trees:
    """Trees of equal depth; node i of a tree has the children 2i + 1 (at most ``cut``) and 2i + 2. Leaves have feature -1."""

    feature: np.ndarray
    cut: np.ndarray
    missing_left: np.ndarray
    value: np.ndarray

    @staticmethod
    def empty(count: int, depth: int) -> Trees:
        shape = (count, (2 << depth) - 1)
        return Trees(np.full(shape, -1, np.int32), np.zeros(shape, np.float32), np.zeros(shape, bool), np.zeros(shape))

    def __len__(self) -> int:
        return len(self.feature)

    def __getitem__(self, part: slice) -> Trees:
        return Trees(self.feature[part], self.cut[part], self.missing_left[part], self.value[part])

    def __add__(self, other: Trees) -> Trees:
        return Trees(*(np.concatenate([getattr(self, n), getattr(other, n)]) for n in ("feature", "cut", "missing_left", "value")))

    def reach(self, tree: int, rows: np.ndarray, missing: np.ndarray | None, levels: int) -> np.ndarray:
        """The node at which each row arrives after so many levels, or the leaf at which it stops before.

        Without ``missing``, the rows are bins. Rows stored by column are fastest.
        """
        feature, cut, left = self.feature[tree], self.cut[tree], self.missing_left[tree]
        number = np.min_scalar_type(len(feature)).type

        def arrive(node: int, levels: int) -> np.ndarray:
            if feature[node] < 0 or not levels:
                return number(node)
            values = rows[:, feature[node]]
            gone = values == 0 if missing is None else missing[:, feature[node]]
            right = values > cut[node].astype(rows.dtype)
            right = right & ~gone if left[node] else right | gone
            return np.where(right, arrive(2 * node + 2, levels - 1), arrive(2 * node + 1, levels - 1))

        return np.broadcast_to(arrive(0, levels), len(rows))

    def steps(self, rows: np.ndarray, missing: np.ndarray | None = None) -> Iterator[np.ndarray]:
        """What each tree adds to the rows' scores."""
        depth = self.feature.shape[1].bit_length() - 1
        for tree in range(len(self)):
            yield self.value[tree][self.reach(tree, rows, missing, depth)]


def _drawn(draw: np.ndarray, params: BoostParams, number: int) -> np.ndarray:
    """The rows that a round learns from, by a hash of their keys and the round."""
    x = draw + np.uint64((params.seed * 1_000_003 + number) * 0x9E3779B97F4A7C15 % (1 << 64))
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return (x >> np.uint64(40)) < np.uint64(int(params.subsample * (1 << 24)))


def _columns(fit: Fit, params: BoostParams, features: int, number: int) -> np.ndarray:
    """The features that a round may split on."""
    allowed = np.arange(features) if fit.columns is None else np.array(fit.columns)
    count = max(1, round(params.feature_subset * len(allowed)))
    drawn = np.zeros(features, bool)
    drawn[np.random.default_rng([params.seed, number]).permutation(allowed)[:count]] = True
    return drawn


def _grow(columns: np.ndarray, params: BoostParams) -> Generator[tuple[Trees, int], np.ndarray, Trees]:
    """Grow one tree. For each level it asks for the sums by derivative, node, feature (of ``columns`` only) and bin."""
    names, tree, weight = np.flatnonzero(columns), Trees.empty(1, params.max_depth), lambda g, h: -params.step_size * g / (h + params.l2)
    for level in range(params.max_depth):
        sums = (yield tree, level) / _UNIT
        first, total = (1 << level) - 1, sums[:, :, 0].sum(axis=2)
        if level == 0:
            tree.value[0, 0] = weight(*total[:, 0])
        upto = np.cumsum(sums[:, :, :, 1:], axis=3)
        # Missing values go right, or left.
        left = np.stack([upto, upto + sums[:, :, :, :1]], axis=1)
        right = total[:, None, :, None, None] - left
        loss = lambda part: part[0] ** 2 / (part[1] + params.l2)
        gain = loss(left) + loss(right) - loss(total)[None, :, None, None]
        fits = np.minimum(left[1], right[1]) >= params.min_child_weight
        gain = np.where(fits, gain, 0).transpose(1, 2, 3, 0).reshape(1 << level, -1)
        best = gain.argmax(axis=1)
        split = np.flatnonzero(gain[np.arange(len(gain)), best] > 1e-6)
        if not len(split):
            break
        feature, cut, side = np.unravel_index(best[split], (len(names), upto.shape[3], 2))
        node = first + split
        tree.feature[0, node], tree.cut[0, node], tree.missing_left[0, node] = names[feature], cut + 1, side == 1
        tree.value[0, 2 * node + 1] = weight(*left[:, side, split, feature, cut])
        tree.value[0, 2 * node + 2] = weight(*right[:, side, split, feature, cut])
    return tree


def _grow_by_lighter_nodes(columns: np.ndarray, params: BoostParams) -> Generator[tuple[Trees, list[int]], np.ndarray, Trees]:
    """Grow one tree, but ask for the sums of only the lighter one of two sibling nodes. The other has the rest of their parent's."""
    names, growing, sums, level = np.flatnonzero(columns), _grow(columns, params), np.empty(0), 0
    tree, _ = next(growing)
    while True:
        first = (1 << level) - 1
        # The places in the level of each node to count and of its sibling.
        pairs = [(0, 0)] if level == 0 else []
        for parent in (p for p in range(first // 2, first) if tree.feature[0, p] >= 0):
            weights = sums[1, parent - first // 2, np.searchsorted(names, tree.feature[0, parent])]
            left = weights[1 : int(tree.cut[0, parent]) + 1].sum() + (weights[0] if tree.missing_left[0, parent] else 0)
            place = 2 * parent + 1 - first
            pairs.append((place, place + 1) if 2 * left <= weights.sum() else (place + 1, place))
        counted = yield tree, [first + light for light, _ in pairs]
        before, sums = sums, np.zeros((2, 1 << level, *counted.shape[2:]))
        for i, (light, heavy) in enumerate(pairs):
            if level:
                sums[:, heavy] = before[:, light // 2] - counted[:, i]
            sums[:, light] = counted[:, i]
        try:
            tree, level = growing.send(sums)
        except StopIteration as grown:
            return grown.value


class Counter:
    """Adds up rows' derivatives by feature and bin. Features with few bins share a column, which numbers their combinations."""

    def __init__(self, bins: np.ndarray, sizes: Sequence[int]) -> None:
        self.sizes, self.shared = sizes, []
        groups: list[list[int]] = []
        for f in sorted(range(len(sizes)), key=lambda f: sizes[f]):
            if not groups or prod(sizes[g] for g in groups[-1]) * sizes[f] > min(_COMBINATIONS, len(bins)):
                groups.append([])
            groups[-1].append(f)
        columns = np.ascontiguousarray(bins.T)
        for group in groups:
            number = np.zeros(len(bins), np.uint16)
            for f in group:
                number = number * np.uint16(sizes[f]) + columns[f]
            self.shared.append((group, number))

    def sums(self, rows: np.ndarray, derivatives: Sequence[np.ndarray], drawn: np.ndarray) -> np.ndarray:
        """The sums over some rows by derivative (first and second), feature (of the drawn ones) and bin."""
        found, own = np.zeros((2, len(self.sizes), max(self.sizes))), np.empty(len(rows), complex)
        # Both are added at once, as the two parts of a complex number.
        own.real, own.imag = (d[rows] for d in derivatives)
        for group, number in self.shared:
            if not drawn[group].any():
                continue
            after = prod(self.sizes[f] for f in group)
            joint = np.zeros(after, complex)
            np.add.at(joint, number.take(rows).astype(np.intp), own)
            for f in group:
                after //= self.sizes[f]
                if drawn[f]:
                    total = joint.reshape(-1, self.sizes[f], after).sum(axis=(0, 2))
                    found[:, f, : self.sizes[f]] = total.real, total.imag
        return found[:, drawn]


@dataclass
class Block:
    """Binned rows, stored by column, with their labels, the hashes by which they are drawn, the models that hold them out, and
    their scores by each model so far."""

    bins: np.ndarray
    label: np.ndarray
    draw: np.ndarray
    valid: np.ndarray
    counter: Counter
    scores: np.ndarray

    @staticmethod
    def of(batch: pa.RecordBatch | pa.Table, sizes: Sequence[int], models: int) -> Block:
        number = lambda name, kind: batch.column(name).to_numpy(zero_copy_only=False).astype(kind)
        bins = np.asfortranarray(np.frombuffer(b"".join(batch.column("bins").to_pylist()), np.uint8).reshape(batch.num_rows, -1))
        scores = np.zeros((models, batch.num_rows))
        return Block(bins, number("label", float), number("draw", np.int64).view(np.uint64), number("valid", np.int64), Counter(bins, sizes), scores)

    def held_out(self, fit: Fit) -> np.ndarray:
        return np.zeros(len(self.label), bool) if fit.held_out is None else self.valid >> fit.held_out & 1 > 0

    def scored(self, trees: dict[int, Trees]) -> Block:
        """The same rows after further trees of some models."""
        scores = self.scores.copy()
        for model, own in trees.items():
            for step in own.steps(self.bins):
                scores[model] += step
        return replace(self, scores=scores)

    def sums(self, model: int, used: np.ndarray, drawn: np.ndarray, tree: Trees, nodes: Sequence[int]) -> np.ndarray:
        """First and second derivatives of the loss, added up by node (all of one level), drawn feature and bin."""
        chance = 1 / (1 + np.exp(-self.scores[model]))
        derivatives = [np.rint(x * _UNIT) for x in (chance - self.label, chance * (1 - chance))]
        at = tree.reach(0, self.bins, None, (nodes[0] + 1).bit_length() - 1)
        return np.stack([self.counter.sums(np.flatnonzero(used & (at == node)), derivatives, drawn) for node in nodes], axis=1)


def _by_score(counts: np.ndarray) -> np.ndarray:
    """Scores, ascending and each once, with their numbers of rows of label 1 and 0."""
    scores, at = np.unique(counts[0], return_inverse=True)
    return np.stack([scores, *(np.bincount(at, c, len(scores)) for c in counts[1:])])


def auc(scores: np.ndarray, label: np.ndarray) -> float | None:
    """Exact ROC AUC, where ties count half; None without rows of both labels."""
    _, yes, no = _by_score(np.stack([scores, label, 1 - label]))
    pairs = yes.sum() * no.sum()
    return float((yes * (np.cumsum(no) - no / 2)).sum() / pairs) if pairs else None


@dataclass
class Fitted:
    """A trained model: its trees, and for each round the AUC on the rows held out."""

    trees: Trees
    curve: list[float | None]

    @property
    def best_round(self) -> int:
        """The earliest round with the greatest AUC."""
        known = [-1.0 if a is None else a for a in self.curve]
        return known.index(max(known)) + 1 if known else len(self.trees)

    @property
    def best_auc(self) -> float | None:
        return self.curve[self.best_round - 1] if self.curve else None

    def stops(self, fit: Fit) -> bool:
        return len(self.trees) >= fit.max_rounds or fit.patience is not None and len(self.curve) - self.best_round >= fit.patience


def _fit_alone(block: Block, fit: Fit, params: BoostParams, sizes: Sequence[int]) -> Fitted:
    """Train one model on rows that are all here."""
    fitted, out = Fitted(Trees.empty(0, params.max_depth), []), block.held_out(fit)
    while not fitted.stops(fit):
        number = len(fitted.trees)
        drawn = _columns(fit, params, len(sizes), number)
        growing = _grow_by_lighter_nodes(drawn, params)
        used, answer = _drawn(block.draw, params, number) & ~out, None
        while True:
            try:
                tree, nodes = growing.send(answer)
            except StopIteration as grown:
                new = grown.value
                break
            answer = block.sums(0, used, drawn, tree, nodes)
        fitted.trees += new
        block = block.scored({0: new})
        if fit.held_out is not None:
            fitted.curve.append(auc(block.scores[0, out], block.label[out]))
    return fitted


def _fit_each_alone(rows: DataFrame, fits: Sequence[Fit], params: BoostParams, sizes: Sequence[int]) -> list[Fitted]:
    spark = rows.sparkSession
    held = spark.sparkContext.broadcast(rows.toArrow())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number in (i for batch in batches for i in batch.column("id").to_pylist()):
            # Nothing is gained here by training a model along with others.
            fit = replace(fits[number], max_rounds=0) if fits[number].follows else fits[number]
            fitted = _fit_alone(Block.of(held.value, sizes, 1), fit, params, sizes)
            trees = [getattr(fitted.trees, n).tobytes() for n in ("feature", "cut", "missing_left", "value")]
            yield pa.RecordBatch.from_pydict({"id": [number], "trees": [trees], "curve": pa.array([fitted.curve], pa.list_(pa.float64()))})

    found = spark.range(0, len(fits), 1, len(fits)).mapInArrow(run, "id long, trees array<binary>, curve array<double>").collect()
    held.unpersist()
    kinds, nodes = (np.int32, np.float32, bool, float), (2 << params.max_depth) - 1
    return [
        Fitted(Trees(*(np.frombuffer(part, kind).reshape(-1, nodes) for part, kind in zip(r["trees"], kinds, strict=True))), list(r["curve"]))
        for r in sorted(found, key=lambda r: r["id"])
    ]


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows in fewer, larger parts."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= _ROWS_A_BLOCK:
            yield pa.Table.from_batches(held)
            held = []
    if any(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def _in_memory(rows: DataFrame, sizes: Sequence[int], models: int) -> RDD:
    """The rows as blocks that stay in the executors' memory between the passes."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_blocks(batches):
            yield pa.RecordBatch.from_pydict({"block": pa.array([pickle.dumps(Block.of(batch, sizes, models), pickle.HIGHEST_PROTOCOL)], pa.binary())})

    spread = rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, "draw")
    return spread.mapInArrow(blocks, "block binary").rdd.map(lambda row: pickle.loads(row.block)).persist(StorageLevel.MEMORY_AND_DISK)


def _scored(state: RDD, trees: dict[int, Trees]) -> RDD:
    """The blocks after further trees of some models. They are kept in memory from their first use on."""
    return state.map(lambda block: block.scored(trees)).persist(StorageLevel.MEMORY_AND_DISK)


def _add_up(state: RDD, asked: dict[int, tuple[Trees, list[int]]], fits: Sequence[Fit], number: int, params: BoostParams, sizes: Sequence[int]) -> dict[int, np.ndarray]:
    """One pass over all rows: the sums that each growing tree asks for. Tasks add up their own rows first, then Spark the tasks."""

    def partial(blocks: Iterator[Block]) -> Iterator[tuple[int, np.ndarray]]:
        total: dict[int, np.ndarray] = {}
        for block in blocks:
            drawn = _drawn(block.draw, params, number)
            for fit, (tree, nodes) in asked.items():
                sums = block.sums(fit, drawn & ~block.held_out(fits[fit]), _columns(fits[fit], params, len(sizes), number), tree, nodes)
                total[fit] = total.get(fit, 0) + sums
        # Some features at a time, so that the next step is spread over tasks too.
        for fit, sums in total.items():
            for part, own in enumerate(np.array_split(sums, _PARTS, axis=2)):
                yield fit * _PARTS + part, own

    found = dict(state.mapPartitions(partial).reduceByKey(np.add, 1 + isqrt(state.getNumPartitions()), int).collect())
    return {fit: np.concatenate([found[fit * _PARTS + part] for part in range(_PARTS)], axis=2) for fit in asked}


def _curves(state: RDD, fits: Sequence[Fit], new: dict[int, Trees], count: int) -> dict[int, list[float | None]]:
    """For each model with rows held out, their exact AUC after each new round.

    The scores of a round are cut into ranges that each fit into a task. Pairs of rows in different ranges are counted from the
    ranges' totals.
    """
    ranges, ranked = 1 + count // _ROWS_A_RANGE, {i: trees for i, trees in new.items() if fits[i].held_out is not None}

    def scores(block: Block, rows: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        for fit, trees in ranked.items():
            out = rows & block.held_out(fits[fit])
            own, bins = block.scores[fit, out], np.asfortranarray(block.bins[out])
            for i, step in enumerate(trees.steps(bins)):
                own = own + step
                yield fit, i, own, block.label[out]

    def drawn(block: Block) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
        for fit, i, own, _ in scores(block, block.draw % np.uint64(count) < np.uint64(_BORDER_ROWS * ranges)):
            yield (fit, i), own

    borders: dict[tuple[int, int], list[np.ndarray]] = {}
    for key, own in state.flatMap(drawn).collect() if ranges > 1 else []:
        borders.setdefault(key, []).append(own)
    cuts = {key: np.unique(np.quantile(own, np.arange(1, ranges) / ranges)) for key, parts in borders.items() if len(own := np.concatenate(parts))}

    def split(block: Block) -> Iterator[tuple[tuple[int, int, int], np.ndarray]]:
        for fit, i, own, label in scores(block, np.ones(len(block.label), bool)):
            counts = _by_score(np.stack([own, label, 1 - label]))
            ends = np.searchsorted(counts[0], cuts.get((fit, i), []))
            for place, part in enumerate(np.split(counts, ends, axis=1)):
                if part.shape[1]:
                    yield (fit, i, place), part

    def ranked_pairs(parts: Iterable[np.ndarray]) -> tuple[float, float, float]:
        _, yes, no = _by_score(np.concatenate(list(parts), axis=1))
        return yes.sum(), no.sum(), (yes * (np.cumsum(no) - no / 2)).sum()

    totals: dict[tuple[int, int], np.ndarray] = {}
    for (fit, i, _), (yes, no, pairs) in sorted(state.flatMap(split).groupByKey().mapValues(ranked_pairs).collect()):
        before = totals.get((fit, i), np.zeros(3))
        totals[fit, i] = before + [yes, no, pairs + yes * before[1]]
    found = {key: float(pairs / (yes * no)) for key, (yes, no, pairs) in totals.items() if yes * no}
    return {fit: [found.get((fit, i)) for i in range(len(trees))] if fit in ranked else [] for fit, trees in new.items()}


def _fit_together(rows: DataFrame, fits: Sequence[Fit], params: BoostParams, sizes: Sequence[int]) -> list[Fitted]:
    fitted, blocks = [Fitted(Trees.empty(0, params.max_depth), []) for _ in fits], _in_memory(rows, sizes, len(fits))
    count = blocks.map(lambda block: len(block.label)).sum()
    unfinished = lambda: [i for i, fit in enumerate(fits) if not fitted[i].stops(fit)]
    while not all(fits[i].follows for i in unfinished()):
        going = unfinished()
        first = state = _scored(blocks, {i: fitted[i].trees for i in going})
        new = {i: Trees.empty(0, params.max_depth) for i in going}
        done = len(fitted[going[0]].trees)
        for number in range(done, done + _ROUNDS_A_STATE):
            growing = {i: _grow_by_lighter_nodes(_columns(fits[i], params, len(sizes), number), params) for i in going if number < fits[i].max_rounds}
            if not growing:
                break
            asked, grown, before = {i: next(g) for i, g in growing.items()}, {}, state
            if number > done:
                state = _scored(before, {i: new[i][-1:] for i in growing})
            while asked:
                sums, asked_next = _add_up(state, asked, fits, number, params, sizes), {}
                for i in asked:
                    try:
                        asked_next[i] = growing[i].send(sums[i])
                    except StopIteration as end:
                        grown[i] = end.value
                asked = asked_next
            if before not in (first, state):
                before.unpersist()
            new |= {i: new[i] + tree for i, tree in grown.items()}
        curves = _curves(first, fits, new, count)
        first.unpersist()
        state.unpersist()
        for i in going:
            # Rounds after the one at which training would have stopped are left out.
            for r in range(len(new[i])):
                fitted[i] = Fitted(fitted[i].trees + new[i][r : r + 1], fitted[i].curve + curves[i][r : r + 1])
                if fitted[i].stops(fits[i]):
                    break
    blocks.unpersist()
    return fitted


def bin_rows(rows: DataFrame, edges: list[np.ndarray]) -> DataFrame:
    """(label, draw, valid, ``features``) with ``bins`` in place of the features: one byte each, 0 for a missing value."""

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = feature_values(batch)
            bins = np.stack([np.searchsorted(e, values[:, i]) + 1 for i, e in enumerate(edges)], axis=1) if len(edges) else np.zeros(values.shape)
            bins = np.where(np.isnan(values), 0, bins).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("label", "draw", "valid")), pa.array([b.tobytes() for b in bins], pa.binary())], names=["label", "draw", "valid", "bins"])

    return rows.select("label", "draw", "valid", "features").mapInArrow(binned, "label double, draw long, valid long, bins binary")


def held_out_bits(*conditions: Column) -> Column:
    """The ``valid`` column: bit i is set where condition i holds."""
    return sum((F.when(c, F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, c in enumerate(conditions)), F.lit(0).cast("long"))


@dataclass
class BinnedRows:
    """Training rows ready for any number of models, and the bins' edges. ``rows`` should be stored, as it is read often."""

    rows: DataFrame
    edges: list[np.ndarray]

    def fit(self, fits: Sequence[Fit], params: BoostParams, alone_bytes: int | None = None) -> list[Fitted]:
        """Train all models. Their trees test feature values, not bins."""
        sizes = [len(e) + 2 for e in self.edges]
        small = self.rows.count() * len(sizes) <= (ALONE_BYTES if alone_bytes is None else alone_bytes)
        found = _fit_each_alone(self.rows, fits, params, sizes) if small else _fit_together(self.rows, fits, params, sizes)
        return [replace(f, trees=self._with_values(f.trees)) for f in found]

    def _with_values(self, trees: Trees) -> Trees:
        borders = np.full((len(self.edges) + 1, 258), np.inf, np.float32)
        for i, edges in enumerate(self.edges):
            borders[i, 1 : len(edges) + 1] = edges
        return replace(trees, cut=borders[trees.feature, trees.cut.astype(np.int64)])


def training_edges(rows: DataFrame, features: int, params: BoostParams) -> list[np.ndarray]:
    """Borders of the bins: exact quantiles of the rows' ``features``."""
    return exact_quantiles(rows, features, params.max_bins)


def node_table(spark: SparkSession, trees: Trees, features: Sequence[str]) -> DataFrame:
    """(round, node, feature, at_most, missing_left, value): every node of a model, from which it can be read back."""
    rows, todo = [], [(t, 0) for t in range(len(trees))]
    while todo:
        t, node = todo.pop()
        split = int(trees.feature[t, node])
        rows.append((t + 1, node, features[split] if split >= 0 else None, float(trees.cut[t, node]), bool(trees.missing_left[t, node]), float(trees.value[t, node])))
        todo += [(t, 2 * node + 1), (t, 2 * node + 2)] if split >= 0 else []
    return spark.createDataFrame(rows, "round int, node int, feature string, at_most float, missing_left boolean, value double")


def read_nodes(nodes: DataFrame, features: Sequence[str]) -> Trees:
    """The trees in a table written by ``node_table``."""
    found, place = nodes.toPandas(), {f: i for i, f in enumerate(features)}
    if found.empty:
        return Trees.empty(0, 0)
    trees = Trees.empty(int(found["round"].max()), int(found["node"].max() + 1).bit_length() - 1)
    at = found["round"].to_numpy() - 1, found["node"].to_numpy()
    trees.feature[at] = [place.get(f, -1) for f in found["feature"]]
    trees.cut[at], trees.missing_left[at], trees.value[at] = found["at_most"], found["missing_left"], found["value"]
    return trees


def positive_probability(trees: Trees, rows: DataFrame, key: str, out_col: str) -> DataFrame:
    """(key, out_col): the model's probability of label 1 for each row, from its ``features``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = feature_values(batch)
            total = np.zeros(len(values))
            for step in trees.steps(values, np.isnan(values)):
                total += step
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(1 / (1 + np.exp(-total)))], names=[key, out_col])

    return rows.select(key, "features").mapInArrow(score, f"{key} {rows.schema[key].dataType.simpleString()}, {out_col} double")


def split_counts(nodes: DataFrame) -> DataFrame:
    """(feature, importance): in how many nodes each feature is tested; unused ones are absent."""
    return nodes.where("feature is not null").groupBy("feature").agg(F.count("*").alias("importance"))
