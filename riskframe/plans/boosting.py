"""Boosted symmetric trees whose training can go on from any saved round.

All splits of one level of a tree share a feature and a border, so a row's leaf
follows from ``depth`` comparisons.  Trees grow in blocks of ``KEPT``:

1. Their splits are chosen on at most ``SAMPLE`` rows, drawn anew every
   ``STRETCH`` rounds by a seeded hash of the key.
2. The values of their leaves come from all rows.  Tasks return a few sums per
   leaf for a whole block, in ``PASSES`` jobs, or none where all rows are drawn.

Gradients are summed as whole multiples of 2**-20, which is exact in any order,
so the trees don't depend on how rows are spread over files and tasks.  The
state of a run is its trees: margins are worked out from them, so a lost
executor or a new session needs nothing else.  While a run grows, its rows are
kept with their margins, which move on after every block, so the work of a
round doesn't depend on how many trees there are.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.plans.trees import Ensemble

SAMPLE = 65_536
STRETCH = 50
KEPT = 10
PASSES = 3
BORDERS = 63
RANGE, RANGES = 50_000, 64
SMOOTHING = 3.0  # added to the second derivatives of a leaf
UNIT = 2.0**20
TREE = "round int, features array<int>, cuts array<int>, values array<double>, rows array<long>"


@dataclass
class Tree:
    features: np.ndarray  # [depth]
    cuts: np.ndarray  # [depth] number of the border; values beyond it go right
    values: np.ndarray  # [2**depth] change of the log-odds
    rows: np.ndarray  # [2**depth] training rows

    def leaf(self, bins: np.ndarray) -> np.ndarray:
        return _leaf(bins, self.features, self.cuts)


def _leaf(bins: np.ndarray, features: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    leaf = np.zeros(bins.shape[1], dtype=np.min_scalar_type((1 << len(features)) - 1))
    for feature, cut in zip(features.tolist(), cuts.tolist(), strict=True):
        leaf <<= 1
        leaf |= bins[feature] > cut
    return leaf


def _with_trees(margin: np.ndarray, bins: np.ndarray, trees: Sequence[Tree]) -> np.ndarray:
    for tree in trees:
        margin = margin + tree.values[tree.leaf(bins)]
    return margin


def _slopes(margin: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    p = 1 / (1 + np.exp(-margin))
    return np.rint((p - label) * UNIT), np.rint(p * (1 - p) * UNIT)


def _leaf_sums(leaf: np.ndarray, margin: np.ndarray, label: np.ndarray, leaves: int) -> np.ndarray:
    """[slope, curve or rows, leaf] sums."""
    return np.array([np.bincount(leaf, w, leaves) for w in (*_slopes(margin, label), None)])


def _further(rows, trees: Sequence[Tree]):
    """The rows with ``trees`` added to their margins, kept for the next rounds."""
    return rows.map(lambda row: (*row[:3], _with_trees(row[3], row[0], trees))).persist(StorageLevel.MEMORY_AND_DISK)


@dataclass
class Column:
    """Bins of one or more features in one code of at most ``BORDERS`` + 1 values, so that one pass sums them all."""

    code: np.ndarray  # [rows]
    size: int
    members: list[tuple[int, int, int]]  # feature, its number of bins, step of the code from one bin to the next


def _columns(bins: np.ndarray) -> list[Column]:
    widths, columns = bins.max(axis=1, initial=0).astype(int) + 1, []
    for feature in np.argsort(widths, kind="stable").tolist():
        width = int(widths[feature])
        if columns and columns[-1].size * width <= BORDERS + 1:
            last = columns[-1]
            last.members.append((feature, width, last.size))
            last.code = last.code + bins[feature] * np.uint8(last.size)
            last.size *= width
        else:
            columns.append(Column(bins[feature], width, [(feature, width, 1)]))
    return columns


def _paired(bins: np.ndarray) -> list[tuple[np.ndarray, Column, Column]]:
    """All features, two columns at a time, with the joint code of both."""
    columns = _columns(bins)
    if len(columns) % 2:
        columns.append(Column(np.zeros(bins.shape[1], dtype=np.uint8), 1, []))
    return [(a.code.astype(np.uint16) * (BORDERS + 1) + b.code, a, b) for a, b in zip(columns[::2], columns[1::2], strict=True)]


def _sums(pairs: list, n_features: int, rows: np.ndarray | None, leaf: np.ndarray, weight: np.ndarray, leaves: int) -> np.ndarray:
    """[feature, leaf, bin] sums over the rows, or over all."""
    width = BORDERS + 1
    total, base, at = np.zeros((n_features, leaves, width)), leaf * width**2, np.empty_like(leaf)
    for code, a, b in pairs:
        np.add(base, code if rows is None else code.take(rows), out=at)
        both = np.bincount(at, weight, leaves * width**2).reshape(leaves, width, width)
        for column, own in ((a, both.sum(axis=2)), (b, both.sum(axis=1))):
            for feature, size, step in column.members:
                if size == column.size:
                    total[feature] = own
                else:
                    total[feature, :, :size] = own[:, : column.size].reshape(leaves, -1, size, step).sum(axis=(1, 3))
    return total


def _packed(slope: np.ndarray, curve: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Slope and curve of each row in one number, so that one pass sums both; the factor of the slope, and the unit of both.

    The unit is the finest power of two, from 1 on, that surely keeps every sum a whole number below 2**53.
    """
    size = max(1.0, np.abs(slope).sum() * curve.sum())
    unit = 2.0 ** max(0, np.ceil((np.log2(size) - 49) / 2))
    curve = np.rint(curve / unit)
    factor = 2.0 ** np.ceil(np.log2(curve.sum() + 1))
    return np.rint(slope / unit) * factor + curve, factor, unit


def _splits(bins: np.ndarray, pairs: list, slope: np.ndarray, curve: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The feature and border of each level that lower the loss most; of equal ones the first.

    Only the smaller half of a split leaf is summed; the other half is the rest of the leaf, exactly, as all sums are whole.
    """
    weight, factor, unit = _packed(slope, curve)
    leaf, features, cuts = np.zeros(bins.shape[1], dtype=np.int64), [], []
    damping, total = SMOOTHING * UNIT / unit, _sums(pairs, len(bins), None, leaf, weight, 1)
    for level in range(depth):
        upto = total.cumsum(axis=2)
        slopes = np.floor(upto / factor)
        curves = upto - slopes * factor
        gains = slopes[..., :-1] ** 2 / (curves[..., :-1] + damping)
        gains += (slopes[..., -1:] - slopes[..., :-1]) ** 2 / (curves[..., -1:] - curves[..., :-1] + damping)
        gains = gains.sum(axis=1)
        feature, cut = np.unravel_index(gains.argmax(), gains.shape)
        features.append(feature)
        cuts.append(cut)
        if level + 1 < depth:
            beyond, leaves = bins[feature] > cut, 1 << level
            small = np.bincount(leaf, beyond, leaves) * 2 < np.bincount(leaf, minlength=leaves)  # the right half is the smaller one
            summed = np.flatnonzero(beyond == small[leaf])
            summed = summed[np.argsort(leaf[summed].astype(np.uint16), kind="stable")]  # leaf by leaf, which needs few sums at a time
            half = _sums(pairs, len(bins), summed, leaf[summed], weight[summed], leaves)
            total -= half
            both, at = np.empty((len(bins), 2 * leaves, BORDERS + 1)), 2 * np.arange(leaves)
            both[:, at + small], both[:, at + ~small] = half, total
            total = both
            leaf = 2 * leaf + beyond
    return np.array(features), np.array(cuts)


def _borders(values: np.ndarray) -> list[float]:
    """At most ``BORDERS`` values that part a column into groups of about equal size."""
    distinct = np.unique(values)
    if len(distinct) > BORDERS + 1:
        distinct = np.unique(np.quantile(values, np.linspace(0, 1, BORDERS + 1), method="inverted_cdf"))
    return ((distinct[:-1] + distinct[1:]) / 2).tolist()


@dataclass
class Boosting:
    """A run: its settings and the trees so far."""

    features: list[str]
    depth: int
    rate: float
    seed: int
    borders: list[list[float]]
    start: float  # log-odds of the training rows' default rate
    n_rows: int
    digest: int  # of the training rows
    trees: list[Tree] = field(default_factory=list)

    @classmethod
    def begin(cls, inputs: DataFrame, features: Sequence[str], key: str, label: str, depth: int, rate: float, seed: int) -> "Boosting":
        """Settings of a run over ``inputs``: key, 0/1 label and filled numeric features."""
        n_rows, positive, digest = _facts(inputs, features, key, label)
        if not n_rows:
            raise ValueError("there are no labelled rows to train on")
        share = min(1.0, SAMPLE / n_rows)
        drawn = inputs.where(_drawn(key, seed) < int(share * 2**32)).select(*features).toArrow()
        odds = np.clip(positive / n_rows, 1e-6, 1 - 1e-6)
        borders = [_borders(column.to_numpy()) for column in drawn.columns]
        return cls(list(features), depth, rate, seed, borders, float(np.log(odds / (1 - odds))), n_rows, digest)

    def check(self, inputs: DataFrame, key: str, label: str, **settings: object) -> None:
        """Fail unless the run's rows and settings are the given ones."""
        other = [name for name, value in settings.items() if getattr(self, name) != value]
        n_rows, _, digest = _facts(inputs, self.features, key, label)
        if (n_rows, digest) != (self.n_rows, self.digest):
            other.append("training rows")
        if other:
            raise ValueError(f"the saved run can't go on, these differ: {', '.join(other)}")

    def _blocks(self, inputs: DataFrame, key: str, label: str) -> DataFrame:
        borders, names = [np.array(b) for b in self.borders], [str(i) for i in range(len(self.features))]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    values = [batch.column(c).to_numpy(zero_copy_only=False) for c in names]
                    bins = np.stack([np.searchsorted(b, v) for b, v in zip(borders, values, strict=True)]).astype(np.uint8)
                    own = [bins, batch.column("label").to_numpy().astype(np.int8), batch.column("draw").to_numpy().astype(np.uint32)]
                    yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in own], names=["bins", "labels", "draws"])

        columns = [F.col(c).alias(name) for c, name in zip(self.features, names, strict=True)]
        rows = inputs.select(*columns, F.col(label).cast("int").alias("label"), _drawn(key, self.seed).alias("draw"))
        return rows.mapInArrow(run, "bins binary, labels binary, draws binary")

    def grow(self, inputs: DataFrame, key: str, label: str, rounds: int) -> None:
        """Add trees until there are ``rounds``; earlier trees stay as they are."""
        if len(self.trees) >= rounds:
            return
        size, start, share = len(self.features), self.start, min(1.0, SAMPLE / self.n_rows)

        def unpacked(row):
            label = np.frombuffer(row.labels, dtype=np.int8)
            draws = np.frombuffer(row.draws, dtype=np.uint32)
            return np.frombuffer(row.bins, dtype=np.uint8).reshape(size, -1), label, draws, np.full(len(label), start)

        kept = [self._blocks(inputs, key, label).rdd.map(unpacked).persist(StorageLevel.MEMORY_AND_DISK)]
        # Trees after the last whole block are grown again, to the same trees, so stops don't change a run.
        del self.trees[len(self.trees) // KEPT * KEPT :]
        drawn = None
        while len(self.trees) < rounds:
            known = len(self.trees)
            if drawn is None or share < 1 and known % STRETCH == 0:
                turn = np.random.default_rng([self.seed, known // STRETCH * STRETCH]).integers(2**32, dtype=np.uint32)

                def chosen(row, turn=turn):
                    own = (row[2] ^ turn) < share * 2**32
                    return row[0][:, own], row[1][own], row[3][own]

                # From the first rows again, so that little has to be worked out anew when an executor is lost.
                kept.append(_further(kept[0], self.trees[:]))
                drawn = [np.ascontiguousarray(np.concatenate(part, axis=-1)) for part in zip(*kept[-1].map(chosen).collect(), strict=True)]
                pairs = _paired(drawn[0])
            bins, labels, margin = drawn
            block: list[Tree] = []
            while len(block) < min(KEPT, rounds - known):
                features, cuts = _splits(bins, pairs, *_slopes(margin, labels), self.depth)
                block.append(self._valued([bins, labels, margin], features, cuts, []))
                margin = _with_trees(margin, bins, block[-1:])
            if share < 1:
                # A leaf's value depends on the trees before it: each pass starts from the last one's values, the first from the drawn rows'.
                for _ in range(PASSES):
                    block = self._settled(kept[-1], block)
                while len(kept) > 2:
                    kept.pop(1).unpersist()
                kept.append(_further(kept[-1], block))
            self.trees += block
            drawn[2] = _with_trees(drawn[2], bins, block) if share < 1 else margin
        for rows in kept:
            rows.unpersist()

    def _tree(self, features: np.ndarray, cuts: np.ndarray, sums: np.ndarray) -> Tree:
        slope, curve, n = sums
        return Tree(features, cuts, -self.rate * slope / (curve + SMOOTHING * UNIT), n.astype(np.int64))

    def _valued(self, drawn: list[np.ndarray], features: np.ndarray, cuts: np.ndarray, recent: list[Tree]) -> Tree:
        """The tree of these splits, with leaf values from the drawn rows, whose margins lack the ``recent`` trees."""
        bins, labels, margin = drawn
        return self._tree(features, cuts, _leaf_sums(_leaf(bins, features, cuts), _with_trees(margin, bins, recent), labels, 1 << self.depth))

    def _settled(self, rows, block: list[Tree]) -> list[Tree]:
        """The same trees with leaf values from all rows, in one job."""
        leaves = 1 << self.depth

        def sums(part):
            total = np.zeros((len(block), 3, leaves))
            for bins, label, _, margin in part:
                for own, tree in zip(total, block, strict=True):
                    leaf = tree.leaf(bins)
                    own += _leaf_sums(leaf, margin, label, leaves)
                    margin = margin + tree.values[leaf]
            yield total

        return [self._tree(t.features, t.cuts, own) for t, own in zip(block, sum(rows.mapPartitions(sums).collect()), strict=True)]

    def round_auc(self, inputs: DataFrame, key: str, label: str, first: int = 1) -> dict[int, float | None]:
        """ROC AUC of each round from ``first`` on over labelled rows, exact, ties one half; None where a class is missing.

        Each round's margins are cut into ranges of about ``RANGE`` rows, which tasks sort on their own.
        """
        trees, start, size = list(self.trees), self.start, len(self.features)
        rows = inputs.where(F.col(label).isNotNull())
        n_rows, few = rows.count(), []
        ranges = min(RANGES, 1 + n_rows // RANGE)
        if ranges > 1:
            some = rows.where(_drawn(key, self.seed) < int(min(1.0, 64 * ranges / n_rows) * 2**32))
            few = [np.frombuffer(r.bins, dtype=np.uint8).reshape(size, -1) for r in self._blocks(some, key, label).collect()]

        def margins(bins: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
            margin = _with_trees(np.full(bins.shape[1], start), bins, trees[: first - 1])
            for number, tree in enumerate(trees[first - 1 :], first):
                margin = _with_trees(margin, bins, [tree])
                yield number, margin

        cuts = {}
        if few:
            cuts = {number: np.quantile(m, np.arange(1, ranges) / ranges) for number, m in margins(np.concatenate(few, axis=1))}

        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, labels in zip(batch.column("bins").to_pylist(), batch.column("labels").to_pylist(), strict=True):
                    positive = np.frombuffer(labels, dtype=np.int8) == 1
                    for number, margin in margins(np.frombuffer(block, dtype=np.uint8).reshape(size, -1)):
                        values, place = np.unique(margin, return_inverse=True)
                        n, pos = np.bincount(place).astype(np.int32), np.bincount(place, positive).astype(np.int32)
                        edges = [0, *np.searchsorted(values, cuts.get(number, []), side="right").tolist(), len(values)]
                        out = [(number, part, values[lo:hi].tobytes(), pos[lo:hi].tobytes(), (n - pos)[lo:hi].tobytes())
                               for part, (lo, hi) in enumerate(zip(edges, edges[1:])) if lo < hi]
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], names=["round", "part", "margins", "pos", "neg"])

        def ranked(group: pa.Table) -> pa.Table:
            joined = [np.frombuffer(b"".join(group[c].to_pylist()), dtype=t) for c, t in (("margins", np.float64), ("pos", np.int32), ("neg", np.int32))]
            values, place = np.unique(joined[0], return_inverse=True)
            pos, neg = (np.bincount(place, n, len(values)).astype(np.int64) for n in joined[1:])
            twice = int((pos * (2 * (np.cumsum(neg) - neg) + neg)).sum())
            own = (group["round"][0].as_py(), group["part"][0].as_py(), int(pos.sum()), int(neg.sum()), twice)
            return pa.table([[v] for v in own], names=["round", "part", "pos", "neg", "twice"])

        long = self._blocks(rows, key, label).mapInArrow(counted, "round long, part long, margins binary, pos binary, neg binary")
        parts = long.groupBy("round", "part").applyInArrow(ranked, "round long, part long, pos long, neg long, twice long")
        totals = {number: (0, 0, 0) for number in range(first, len(trees) + 1)}
        for number, _, pos, neg, twice in sorted(parts.collect()):  # at most RANGES rows a round
            all_pos, all_neg, pairs = totals[number]
            totals[number] = all_pos + pos, all_neg + neg, pairs + twice + 2 * pos * all_neg
        return {number: pairs / (2.0 * pos * neg) if pos and neg else None for number, (pos, neg, pairs) in totals.items()}

    def ensemble(self, rounds: int | None = None) -> Ensemble:
        """The first ``rounds`` trees node by node, in half log-odds as Spark's own model has them; node i has children 2i + 1 and 2i + 2."""
        trees = self.trees[:rounds]
        inner, leaves = (1 << self.depth) - 1, 1 << self.depth
        shape = (len(trees), inner + leaves)
        feature, left, right = (np.full(shape, -1, dtype=np.int64) for _ in range(3))
        threshold, value, cover = (np.zeros(shape) for _ in range(3))
        node = np.arange(inner)
        left[:, :inner], right[:, :inner] = 2 * node + 1, 2 * node + 2
        level = np.log2(node + 1).astype(int)
        for t, tree in enumerate(trees):
            feature[t, :inner] = tree.features[level]
            edges = [self.borders[f][c] if c < len(self.borders[f]) else np.inf for f, c in zip(tree.features, tree.cuts, strict=True)]
            threshold[t, :inner] = np.array(edges)[level]
            value[t, inner:] = (tree.values + (self.start if t == 0 else 0)) / 2
            cover[t, inner:] = tree.rows
        for i in reversed(range(inner)):
            cover[:, i] = cover[:, 2 * i + 1] + cover[:, 2 * i + 2]
            mass = value[:, 2 * i + 1] * cover[:, 2 * i + 1] + value[:, 2 * i + 2] * cover[:, 2 * i + 2]
            value[:, i] = np.divide(mass, cover[:, i], out=np.zeros(len(trees)), where=cover[:, i] > 0)
        return Ensemble(feature, threshold, left, right, value, cover, np.ones(len(trees)), self.depth)

    def save(self, spark: SparkSession, path: str) -> str:
        """Write all that another session needs to go on."""
        rows = [(i + 1, *(x.tolist() for x in (t.features, t.cuts, t.values, t.rows))) for i, t in enumerate(self.trees)]
        spark.createDataFrame(rows, TREE).coalesce(1).write.parquet(f"{path}/trees")
        settings = {k: v for k, v in self.__dict__.items() if k != "trees"}
        spark.createDataFrame([(json.dumps(settings),)], "value string").coalesce(1).write.text(f"{path}/settings")
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Boosting":
        settings = json.loads(spark.read.text(f"{path}/settings").first()[0])
        rows = spark.read.parquet(f"{path}/trees").orderBy("round").collect()
        return cls(**settings, trees=[Tree(*(np.array(x) for x in r[1:])) for r in rows])


def _drawn(key: str, seed: int):
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed + 2), F.col(key)), 32)


def _facts(inputs: DataFrame, features: Sequence[str], key: str, label: str) -> tuple[int, int, int]:
    content = F.xxhash64(key, label, *features)
    n, positive, digest = inputs.agg(F.count(F.lit(1)), F.coalesce(F.sum(label), F.lit(0)), F.coalesce(F.bit_xor(content), F.lit(0))).first()
    return n, int(positive), digest
