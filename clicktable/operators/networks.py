"""Small networks for tuning trials: ReLU units, a sigmoid output and Huber loss.

Each task trains on its own partition in small batches, starting from common
weights; after every epoch these become the mean of what the tasks reached,
weighted by their rows.  All trials of a tuning run share each pass over the
points, so a pass costs two short jobs however many trials there are.  The
driver sees the weights only, whatever the number of points or tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktable.operators import metrics
from clicktable.session import cut_lineage, ship_package

SEED = 42


@dataclass(frozen=True)
class Trial:
    """Settings of one fit; ``batch`` rows make one step of size ``lr``."""

    optimizer: str = "adam"
    lr: float = 0.001
    batch: int = 64
    hidden: int = 3
    inputs: int = 2

    def __post_init__(self):
        if self.optimizer not in ("adam", "sgd"):
            raise ValueError(f"optimizer must be 'adam' or 'sgd', not {self.optimizer!r}")

    @property
    def size(self) -> int:
        """Number of weights: hidden layer and its biases, output layer and its bias."""
        return self.hidden * (self.inputs + 2) + 1

    def start(self, seed: int = SEED) -> np.ndarray:
        """Starting state: weights, two moments of their gradients, and the steps taken."""
        state = np.zeros(3 * self.size + 1)
        hidden, _, output, _ = self.layers(state)
        # Directions spread evenly around the circle leave no side of the points without a unit.
        rng = np.random.default_rng(seed)
        turn = 2 * np.pi * (np.arange(self.hidden) + rng.random()) / self.hidden
        hidden[:] = rng.normal(0, 0.5, hidden.shape) if self.inputs != 2 else np.stack([np.cos(turn), np.sin(turn)])
        output[:] = rng.uniform(-1, 1, self.hidden)
        return state

    def layers(self, state: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Views of the weights in ``state``."""
        a, b = self.hidden * self.inputs, self.hidden * (self.inputs + 1)
        return state[:a].reshape(self.inputs, self.hidden), state[a:b], state[b : self.size - 1], state[self.size - 1 : self.size]

    def score(self, state: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Outputs of the hidden units and of the network."""
        hidden, bias, output, last = self.layers(state)
        units = np.maximum(x @ hidden + bias, 0)
        return units, 1 / (1 + np.exp(-np.clip(units @ output + last, -500, 500)))

    def step(self, state: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
        units, p = self.score(state, x)
        # |p - y| is below 1, where the Huber loss is half the square.
        slope = (p - y) * p * (1 - p) / len(y)
        back = np.outer(slope, self.layers(state)[2]) * (units > 0)
        gradient = np.concatenate([(x.T @ back).ravel(), back.sum(0), slope @ units, [slope.sum()]])
        n = self.size
        weights, mean, square = state[:n], state[n : 2 * n], state[2 * n : 3 * n]
        state[-1] += 1
        if self.optimizer == "sgd":
            weights -= self.lr * gradient
            return
        mean += 0.1 * (gradient - mean)
        square += 0.001 * (gradient**2 - square)
        weights -= self.lr * mean / (1 - 0.9 ** state[-1]) / (np.sqrt(square / (1 - 0.999 ** state[-1])) + 1e-7)


def arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    x = pc.list_flatten(batch.column("x")).to_numpy(zero_copy_only=False).astype(float)
    return x.reshape(batch.num_rows, -1), batch.column("label").to_numpy(zero_copy_only=False).astype(float)


def train_epoch(points: DataFrame, trials: list[Trial], states: dict[int, np.ndarray], epoch: int) -> dict[int, np.ndarray]:
    """The states after every point was used once."""

    def apply(batches):
        rng = np.random.default_rng([SEED, epoch, TaskContext.get().partitionId()])
        own, rows = {k: s.copy() for k, s in states.items()}, 0
        for batch in batches:
            x, y = arrays(batch)
            order = rng.permutation(len(y))
            x, y, rows = x[order], y[order], rows + len(y)
            for k, state in own.items():
                for low in range(0, len(y), trials[k].batch):
                    trials[k].step(state, x[low : low + trials[k].batch], y[low : low + trials[k].batch])
        if rows:
            yield pa.RecordBatch.from_pydict({"trial": pa.array(list(own), pa.int32()), "rows": [rows] * len(own), "state": [s.tolist() for s in own.values()]})

    reached = points.mapInArrow(apply, "trial int, rows long, state array<double>").select("trial", "rows", F.posexplode("state").alias("at", "x"))
    mixed = {k: s.copy() for k, s in states.items()}
    for r in reached.groupBy("trial", "at").agg((F.sum(F.col("x") * F.col("rows")) / F.sum("rows")).alias("x")).collect():
        mixed[r["trial"]][r["at"]] = r["x"]
    return mixed


def score_points(points: DataFrame, trials: list[Trial], states: dict[int, np.ndarray]) -> DataFrame:
    """``trial, label, score`` of every point under every state."""

    def apply(batches):
        for batch in batches:
            x, _ = arrays(batch)
            for k, state in states.items():
                yield pa.RecordBatch.from_pydict({"trial": pa.array([k] * len(x), pa.int32()), "label": batch.column("label"), "score": trials[k].score(state, x)[1]})

    return points.mapInArrow(apply, f"trial int, label {dict(points.dtypes)['label']}, score double")


def deal(points: DataFrame, workers: int) -> DataFrame:
    """Points (``point_id, x, label``) dealt to a fixed number of tasks, so that a rerun trains alike."""
    ship_package(points.sparkSession)
    return cut_lineage(points.select("point_id", "x", "label").repartition(workers, "point_id").sortWithinPartitions("point_id"))


def fit_trials(train: DataFrame, trials: list[Trial], epochs: int, workers: int = 8) -> dict[int, np.ndarray]:
    """States of all trials after ``epochs`` passes."""
    train, states = deal(train, workers), {k: t.start() for k, t in enumerate(trials)}
    for epoch in range(epochs):
        states = train_epoch(train, trials, states, epoch)
    return states


def tune(train: DataFrame, valid: DataFrame, trials: list[Trial], epochs: int = 50, patience: int = 5, least: float = 0.001, workers: int = 8):
    """Train each trial until its validation AUC stops improving.

    An epoch improves if its AUC beats that of the last improving epoch by more
    than ``least``; a trial ends after ``patience`` epochs in a row that don't.
    Returns rows (trial, epoch, train loss, validation AUC, kept) and the state
    of each trial's kept epoch, its last improving one.
    """
    train, valid = deal(train, workers), deal(valid, workers)
    live, kept, best, rows = {k: t.start() for k, t in enumerate(trials)}, {}, {}, []
    for epoch in range(epochs):
        live = train_epoch(train, trials, live, epoch)
        loss = metrics.huber(score_points(train, trials, live), ["trial"])
        auc = metrics.auc_thresholds(score_points(valid, trials, live), ["trial"])
        found = {r["trial"]: r for r in loss.join(auc.select("trial", "auc"), "trial", "full").collect()}
        for k in list(live):
            train_loss, score = (found[k]["huber"], found[k]["auc"]) if k in found else (None, None)
            rows.append((k, epoch, train_loss, score))
            if epoch == 0 or (score or 0) > (best[k][1] or 0) + least:
                best[k], kept[k] = (epoch, score), live[k]
            elif epoch - best[k][0] >= patience:
                del live[k]
        if not live:
            break
    return [(*row, best[row[0]][0] == row[1]) for row in rows], kept
