"""Gradient boosting on histograms (Friedman 2001), for many fits at once.

Feature values are replaced once by the number of their bin.  A tree level
then needs only sums: the residuals and rows of every node, feature and bin.
Blocks of rows compute their sums apart, the sums are added, and the best cut
of each node follows.  So a level is one Spark job for all fits together,
whatever the number of rows.  Fits on up to ``ROWS_IN_TASK`` rows have little
to add up, and would mostly wait for thousands of jobs: each runs all its rounds
in one task, beside the others.

Both ways grow the same trees from the same sums.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.models.validation import ROWS_PER_PARTITION, training_rows
from gridpanel.session import stored_table

BINS = 255
ROWS_IN_TASK = 2_000_000  # about 30 bytes each, and as much again for a few features more
STORE_EVERY = 25  # rounds after which the predictions so far are written down


@dataclass(frozen=True)
class BoostRules:
    """``rate`` times each tree's value is added.  A tree sees ``row_sample`` of the rows and
    ``feature_share`` of the features; a leaf holds ``least_rows`` or more."""

    rounds: int = 300
    depth: int = 6
    rate: float = 0.05
    row_sample: float = 1.0
    feature_share: float = 1.0
    least_rows: int = 1
    seed: int = 42


@dataclass
class Tree:
    """Nodes in heap order.  A node with ``feature`` -1 is a leaf; rows up to bin ``cut`` go left."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    @classmethod
    def empty(cls, depth: int) -> Tree:
        size = (2 << depth) - 1
        return cls(np.full(size, -1, np.int16), np.zeros(size, np.int16), np.zeros(size))

    def descend(self, x: np.ndarray, node: np.ndarray) -> np.ndarray:
        """The node of each row of bins one level further down; rows in a leaf stay."""
        feature = self.feature[node]
        right = x.ravel().take(np.arange(len(x)) * x.shape[1] + feature) > self.cut[node]
        return np.where(feature >= 0, 2 * node + 1 + right, node)

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each row of bins."""
        node = np.zeros(len(x), np.int64)
        while (self.feature[node] >= 0).any():
            node = self.descend(x, node)
        return node

    def split(self, node: int, cut: Cut) -> None:
        self.feature[node], self.cut[node] = cut.feature, cut.bin
        self.value[2 * node + 1], self.value[2 * node + 2] = cut.left, cut.right


@dataclass(frozen=True, order=True)
class Cut:
    """A cut of a node: the larger ``gain`` wins, then the lower feature and bin."""

    loss: float  # the gain, negated
    feature: int
    bin: int
    left: float
    right: float


def best_cuts(sums: np.ndarray, features, least_rows: int) -> list[Cut | None]:
    """The best cut of each node; ``sums`` is indexed by node, feature, kind (residual, rows) and bin."""
    left = np.cumsum(sums, 3)[..., :-1]
    total = sums.sum(3)
    right = total[..., None] - left
    allowed = np.minimum(left[:, :, 1], right[:, :, 1]) >= max(least_rows, 1)
    gain = np.where(allowed, left[:, :, 0] ** 2 / np.maximum(left[:, :, 1], 1) + right[:, :, 0] ** 2 / np.maximum(right[:, :, 1], 1), -np.inf)
    gain = np.round(gain - (total[:, :, 0] ** 2 / total[:, :, 1])[..., None], 12)
    found = []
    for n, best in enumerate(gain.reshape(len(gain), -1).argmax(1)):  # the first of equal gains: the lower feature, then bin
        f, k = divmod(int(best), gain.shape[2])
        (lost, rows), (other, others) = left[n, f, :, k], right[n, f, :, k]
        found.append(Cut(-float(gain[n, f, k]), int(features[f]), k, float(lost / rows), float(other / others)) if gain[n, f, k] > 0 else None)
    return found


def best_cut(sums: np.ndarray, feature: int, least_rows: int) -> Cut | None:
    """The best cut on one feature; ``sums`` has the residual sum and the rows of each bin."""
    return best_cuts(sums[None, None], [feature], least_rows)[0]


def chosen_features(width: int, rules: BoostRules, step: int) -> np.ndarray:
    """The features that a round may cut on."""
    count = max(1, round(rules.feature_share * width))
    return np.sort(np.random.default_rng([rules.seed, step]).permutation(width)[:count])


def node_sums(x: np.ndarray, residual: np.ndarray, node: np.ndarray, level: int, features: np.ndarray):
    """The nodes of ``level`` that hold rows, and their sums by node, feature, kind (residual, rows) and bin.

    ``node`` has the node of each row.
    """
    place = node - ((1 << level) - 1)
    here = place >= 0
    if not here.all():
        x, residual, place = x[here], residual[here], place[here]
    held = np.bincount(place, minlength=1 << level) > 0
    first, shape = ((np.cumsum(held) - 1) * (BINS + 1))[place], (int(held.sum()), BINS + 1)
    sums = np.empty((shape[0], len(features), 2, BINS + 1))
    for k, f in enumerate(features):
        code = first + x[:, f]
        sums[:, k, 0] = np.bincount(code, residual, shape[0] * shape[1]).reshape(shape)
        sums[:, k, 1] = np.bincount(code, minlength=shape[0] * shape[1]).reshape(shape)
    return np.flatnonzero(held) + (1 << level) - 1, sums


class BlockState:
    """The rows of some blocks, and what the trees so far predict for them; ``blocks`` has each block's number and size."""

    def __init__(self, x: np.ndarray, y: np.ndarray, predicted: np.ndarray, blocks: list[tuple[int, int]], rules: BoostRules):
        self.x, self.y, self.predicted, self.blocks, self.rules = x, y, predicted, blocks, rules

    @classmethod
    def joined(cls, states: list[BlockState]) -> BlockState:
        states = sorted(states, key=lambda s: s.blocks)
        return cls(*(np.concatenate([getattr(s, part) for s in states]) for part in ("x", "y", "predicted")),
                   [block for s in states for block in s.blocks], states[0].rules)

    def sampled(self, step: int) -> np.ndarray:
        if self.rules.row_sample >= 1:
            return np.ones(len(self.y), bool)
        return np.concatenate([np.random.default_rng([self.rules.seed, step, block]).random(size) < self.rules.row_sample
                               for block, size in self.blocks])

    def add(self, tree: Tree, leaves: np.ndarray | None = None) -> None:
        self.predicted = self.predicted + self.rules.rate * tree.value[tree.leaves(self.x) if leaves is None else leaves]

    def sums(self, tree: Tree, level: int, step: int, features: np.ndarray):
        rows = self.sampled(step)
        x = self.x[rows]
        return node_sums(x, (self.y - self.predicted)[rows], tree.leaves(x), level, features)


def boost_in_task(state: BlockState) -> list[Tree]:
    """All rounds of a fit whose rows are in one task."""
    rules, trees = state.rules, []
    for step in range(rules.rounds):
        tree, features = Tree.empty(rules.depth), chosen_features(state.x.shape[1], rules, step)
        rows, node = state.sampled(step), np.zeros(len(state.y), np.int64)
        x, residual = np.asfortranarray(state.x[rows]), (state.y - state.predicted)[rows]
        for level in range(rules.depth):
            nodes, sums = node_sums(x, residual, node[rows], level, features)
            cuts = [(n, cut) for n, cut in zip(nodes.tolist(), best_cuts(sums, features, rules.least_rows)) if cut]
            if not cuts:
                break
            for n, cut in cuts:
                tree.split(n, cut)
            node = tree.descend(state.x, node)
        state.add(tree, node)
        trees.append(tree)
    return trees


@dataclass
class BoostedModel:
    """A fitted model: the mean label, and per round the trees with thresholds in the features' own units."""

    features: list[str]
    start: float | None
    rate: float
    edges: list[np.ndarray]
    trees: list[Tree] = field(default_factory=list)

    def bins(self, columns: list[np.ndarray]) -> np.ndarray:
        """A row of bins for each row of feature values."""
        return np.stack([np.searchsorted(e, np.asarray(c, float)) for e, c in zip(self.edges, columns)], 1)

    def staged(self, x: np.ndarray):
        """Predictions after 0, 1, 2, ... rounds."""
        out = np.full(len(x), self.start)
        yield out
        for tree in self.trees:
            out = out + self.rate * tree.value[tree.leaves(x)]
            yield out

    def transform(self, df: DataFrame, prediction: str = "prediction") -> DataFrame:
        """``df`` with a prediction; NULL where a feature is missing, or if there were no training rows."""
        if self.start is None:
            return df.withColumn(prediction, F.lit(None).cast("double"))
        model = self

        @F.pandas_udf("double")
        def predict(rows):
            import pandas as pd
            return pd.Series(list(model.staged(model.bins([rows[c] for c in rows.columns])))[-1])

        whole = F.array_max(F.array(*[F.col(c).isNull() for c in self.features]))
        return df.withColumn(prediction, F.when(~whole, predict(F.struct(*self.features))))

    def nodes(self) -> list[tuple]:
        """``(round, node, feature, threshold, value)`` of every node that rows can reach."""
        out = []
        for step, tree in enumerate(self.trees, 1):
            reached = [0]
            for node in reached:
                f = int(tree.feature[node])
                edge = float(self.edges[f][tree.cut[node]]) if f >= 0 else None
                out.append((step, node, self.features[f] if f >= 0 else None, edge, float(tree.value[node])))
                reached += [2 * node + 1, 2 * node + 2] if f >= 0 else []
        return out

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a table of nodes, with the start value and the rate as row 0."""
        rows = [(0, 0, ",".join(self.features), self.rate, self.start), *self.nodes()]
        spark.createDataFrame(rows, "round int, node int, feature string, threshold double, value double").coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedModel:
        head, *rows = spark.read.parquet(path).orderBy("round", "node").collect()
        features = head["feature"].split(",")
        edges = [np.unique([r["threshold"] for r in rows if r["feature"] == f]) for f in features]
        model = cls(features, head["value"], head["threshold"], edges)
        deepest = max((r["node"] + 1 for r in rows), default=1).bit_length() - 1
        for r in rows:
            if r["round"] > len(model.trees):
                model.trees.append(Tree.empty(deepest))
            tree = model.trees[-1]
            tree.value[r["node"]] = r["value"]
            if r["feature"]:
                f = features.index(r["feature"])
                tree.feature[r["node"]], tree.cut[r["node"]] = f, np.searchsorted(edges[f], r["threshold"])
        return model


def bin_edges(data: DataFrame, features: list[str]) -> list[np.ndarray]:
    """Upper edges of at most ``BINS`` bins of about equal size for each feature.

    A feature with few different values gets a bin for each of them.
    """
    shares = F.array(*[F.lit(k / BINS) for k in range(1, BINS + 1)])
    row = data.agg(*[F.percentile_approx(c, shares, 100_000).alias(c) for c in features]).head()
    return [np.unique(np.array(row[c] or [0.0], float)) for c in features]


def boost(data: DataFrame, features: list[str], fits: dict[str, tuple[str, BoostRules]], label: str = "label",
          block_rows: int = ROWS_IN_TASK) -> dict[str, BoostedModel]:
    """Fit all models of ``fits``, which maps names to a SQL condition for the training rows and the rules.

    A fit without rows gives a model that predicts NULL.  Rows are placed by
    their values alone, so the same rows give the same models on any cluster.
    Above ``block_rows`` rows the blocks stay apart and send their sums.
    """
    names = list(fits)
    rules = [fits[name][1] for name in names]
    picks = [F.coalesce(F.expr(fits[name][0]), F.lit(False)).alias(f"__fit{k}") for k, name in enumerate(names)]
    chosen = data.select(*[F.col(c).cast("double") for c in features], F.col(label).cast("double").alias("__label"), *picks)
    size = chosen.count()
    parts = max(1, -(-size // min(block_rows, ROWS_PER_PARTITION)))
    rows = training_rows(chosen, parts)
    edges = bin_edges(rows, features)
    binner = BoostedModel(features, 0.0, 0.0, edges)
    starts = rows.agg(*[F.avg(F.when(F.col(f"__fit{k}"), F.col("__label"))).alias(str(k)) for k in range(len(names))]).head()
    models = {name: BoostedModel(features, starts[k], r.rate, edges) for k, (name, r) in enumerate(zip(names, rules))}

    def pack(batches):
        from pyspark import TaskContext
        held = [pa.Table.from_batches([batch]) for batch in batches]
        if held:
            table = pa.concat_tables(held)
            x = binner.bins([table.column(c).to_numpy() for c in features]).astype(np.uint8)
            y = table.column("__label").to_numpy()
            for k in range(len(names)):
                own = table.column(f"__fit{k}").to_numpy()
                if own.any():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([k], pa.int32()), pa.array([TaskContext.get().partitionId()], pa.int32()),
                         pa.array([x[own].tobytes()]), pa.array([y[own].tobytes()]),
                         pa.array([np.full(own.sum(), starts[k]).tobytes()])], ["fit", "block", "x", "y", "predicted"])

    schema = "fit int, block int, x binary, y binary, predicted binary"
    blocks = stored_table(rows.mapInArrow(pack, schema), "boosting")
    rows.unpersist()
    grow = _boost_blocks if size > block_rows else _boost_tasks
    for k, trees in grow(blocks, rules, len(features)).items():
        models[names[k]].trees = trees
    return models


def _states(batches, rules: list[BoostRules], width: int):
    for batch in batches:
        for k, block, x, y, predicted in zip(*((value.as_py() for value in column) for column in batch.columns)):
            yield k, BlockState(np.frombuffer(x, np.uint8).reshape(-1, width), np.frombuffer(y), np.frombuffer(predicted), [(block, len(y) // 8)], rules[k])


def _boost_tasks(blocks: DataFrame, rules: list[BoostRules], width: int) -> dict[int, list[Tree]]:
    """One task for each fit."""
    def run(batches):
        held: dict[int, list[BlockState]] = {}
        for k, state in _states(batches, rules, width):
            held.setdefault(k, []).append(state)
        while held:
            k, states = held.popitem()
            trees = boost_in_task(BlockState.joined(states))
            parts = [np.stack([getattr(t, part) for t in trees]).tobytes() if trees else b"" for part in ("feature", "cut", "value")]
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), *[pa.array([p]) for p in parts]],
                                             ["fit", "feature", "cut", "value"])

    found = {}
    spread = blocks.repartitionById(len(rules), F.col("fit"))
    for row in spread.mapInArrow(run, "fit int, feature binary, cut binary, value binary").collect():
        shape = -1, (2 << rules[row["fit"]].depth) - 1
        parts = [np.frombuffer(row[c], t).reshape(shape) for c, t in (("feature", np.int16), ("cut", np.int16), ("value", float))]
        found[row["fit"]] = [Tree(*part) for part in zip(*parts)]
    return found


def _boost_blocks(blocks: DataFrame, rules: list[BoostRules], width: int) -> dict[int, list[Tree]]:
    """One job for each tree level: blocks send their sums, which are added and searched by node and feature."""
    trees: dict[int, list[Tree]] = {k: [] for k in range(len(rules))}
    stored_at = 0
    fields = "fit int, node int, feature int"

    def states(batches, known, since):
        for k, state in _states(batches, rules, width):
            for tree in known[k][since:]:
                state.add(tree)
            yield k, state

    for step in range(max(r.rounds for r in rules)):
        if step - stored_at >= STORE_EVERY:
            blocks, stored_at = _with_predictions(blocks, states, trees, stored_at), step
        growing = {k: Tree.empty(r.depth) for k, r in enumerate(rules) if step < r.rounds}
        open_fits = set(growing)
        for level in range(max(rules[k].depth for k in growing)):
            open_fits = {k for k in open_fits if level < rules[k].depth}
            if not open_fits:
                break

            def count(batches, since=stored_at, open_fits=open_fits, level=level):
                for k, state in states(batches, trees, since):
                    if k in open_fits:
                        features = chosen_features(width, rules[k], step)
                        for node, sums in zip(*state.sums(growing[k], level, step, features)):
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(np.full(len(features), k), pa.int32()), pa.array(np.full(len(features), node), pa.int32()),
                                 pa.array(features, pa.int32()), pa.array([s.tobytes() for s in sums])],
                                ["fit", "node", "feature", "sums"])

            def search(batches):
                here, held = None, None
                for batch in batches:
                    for *key, sums in zip(*(column.to_pylist() for column in batch.columns)):
                        sums = np.frombuffer(sums).reshape(2, -1)
                        if key != here:
                            if here:
                                yield from found(here, held)
                            here, held = key, np.zeros(sums.shape)
                        held += sums
                if here:
                    yield from found(here, held)

            def found(key, sums):
                cut = best_cut(sums, key[2], rules[key[0]].least_rows)
                if cut:
                    yield pa.RecordBatch.from_pylist([{"fit": key[0], "node": key[1], "feature": key[2], "loss": cut.loss,
                                                       "bin": cut.bin, "left": cut.left, "right": cut.right}], schema=found_schema)

            found_schema = pa.schema([("fit", pa.int32()), ("node", pa.int32()), ("feature", pa.int32()), ("loss", pa.float64()),
                                      ("bin", pa.int32()), ("left", pa.float64()), ("right", pa.float64())])
            cuts: dict[tuple[int, int], Cut] = {}
            sums = blocks.mapInArrow(count, f"{fields}, sums binary").repartition("fit", "node", "feature")
            for row in (sums.sortWithinPartitions("fit", "node", "feature")
                        .mapInArrow(search, f"{fields}, loss double, bin int, left double, right double").collect()):
                cut = Cut(row["loss"], row["feature"], row["bin"], row["left"], row["right"])
                key = row["fit"], row["node"]
                cuts[key] = min(cut, cuts.get(key, cut))
            for (k, node), cut in cuts.items():
                growing[k].split(node, cut)
            open_fits = {k for k, _ in cuts}
        for k, tree in growing.items():
            trees[k].append(tree)
    return trees


def _with_predictions(blocks: DataFrame, states, trees, since: int) -> DataFrame:
    """The blocks with the predictions of all trees so far, written to shared storage."""
    def update(batches):
        for batch in batches:
            predicted = [state.predicted.tobytes() for _, state in states([batch], trees, since)]
            yield batch.set_column(batch.schema.get_field_index("predicted"), "predicted", pa.array(predicted))

    return stored_table(blocks.mapInArrow(update, blocks.schema), "boosting")


def staged_errors(rows: DataFrame, models: dict[int, BoostedModel], key: str, label: str = "label") -> DataFrame:
    """Sums of errors after every round, each row predicted by the model that ``key`` names.

    ``round``, ``n``, ``squared``, ``absolute`` and ``error`` come in parts that are yet to be added up.
    """
    features = next(iter(models.values())).features if models else []
    schema = "round int, n long, squared double, absolute double, error double"

    def errors(batches):
        for batch in batches:
            keys, wanted = (batch.column(c).to_numpy(zero_copy_only=False) for c in (key, label))
            for k in np.unique(keys):
                own, model = keys == k, models[int(k)]
                x = model.bins([batch.column(c).to_numpy(zero_copy_only=False)[own] for c in features])
                e = np.stack([p - wanted[own] for p in model.staged(x)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(e)), pa.int32()), pa.array(np.full(len(e), own.sum()), pa.int64()),
                     pa.array((e ** 2).sum(1)), pa.array(np.abs(e).sum(1)), pa.array(e.sum(1))],
                    [part.split()[0] for part in schema.split(", ")])

    return rows.select(key, label, *features).mapInArrow(errors, schema)
