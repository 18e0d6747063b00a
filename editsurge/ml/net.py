"""A small feed-forward net, trained in mini-batches on many machines at once.

Rows are dealt by a seeded hash into shards of at most about ``shard_rows``. In each pass every
shard starts from the same weights and takes one Adam step for each batch of its rows; then the
weights and moments of all shards are averaged. A table that fits one shard is trained batch by
batch exactly as on a single machine. The result depends on the rows and the seed only, not on
how the rows are partitioned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editsurge.session import materialize

BETAS, EPSILON = (0.9, 0.999), 1e-8


def layers(weights: np.ndarray, sizes: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The flat weight vector as one (matrix, bias) view for each layer."""
    out, at = [], 0
    for a, b in zip(sizes, sizes[1:]):
        out.append((weights[at:at + a * b].reshape(a, b), weights[at + a * b:at + (a + 1) * b]))
        at += (a + 1) * b
    return out


def starting_weights(sizes: list[int], seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return np.concatenate([np.append(rng.normal(0, np.sqrt(2 / a), a * b), np.zeros(b)) for a, b in zip(sizes, sizes[1:])])


def loss_and_gradient(weights: np.ndarray, sizes: list[int], x: np.ndarray, y: np.ndarray, pos_weight: float, dropout: float = 0.0,
                      rng: np.random.Generator | None = None) -> tuple[float, np.ndarray]:
    """Mean weighted log loss of a batch and its gradient; ``dropout`` silences hidden units at random."""
    net, inputs, gates = layers(weights, sizes), [x], []
    for w, b in net[:-1]:
        z = inputs[-1] @ w + b
        gate = (z > 0) / (1 - dropout)
        if dropout:
            gate *= rng.random(z.shape) >= dropout
        gates.append(gate)
        inputs.append(z * gate)
    z = (inputs[-1] @ net[-1][0] + net[-1][1])[:, 0]
    loss = pos_weight * y * np.logaddexp(0, -z) + (1 - y) * np.logaddexp(0, z)
    p = 0.5 * (1 + np.tanh(z / 2))
    back, gradient = (((1 - y) * p - pos_weight * y * (1 - p)) / len(y))[:, None], np.empty_like(weights)
    for k in range(len(net) - 1, -1, -1):
        w, b = layers(gradient, sizes)[k]
        w[:], b[:] = inputs[k].T @ back, back.sum(0)
        if k:
            back = back @ net[k][0].T * gates[k - 1]
    return float(loss.mean()), gradient


def _train_pass(state: np.ndarray, sizes: list[int], x: np.ndarray, y: np.ndarray, seed: list[int], batch_size: int, rate: float,
                dropout: float, pos_weight: float) -> np.ndarray:
    """One Adam step for each batch of a shard. ``state``: weights, both moments and the steps so far."""
    rng, step = np.random.default_rng(seed), state[-1]
    weights, mean, square = (part.copy() for part in np.split(state[:-1], 3))
    order = rng.permutation(len(y))
    for lo in range(0, len(y), batch_size):
        rows = order[lo:lo + batch_size]
        gradient = loss_and_gradient(weights, sizes, x[rows], y[rows], pos_weight, dropout, rng)[1]
        step += 1
        mean += (1 - BETAS[0]) * (gradient - mean)
        square += (1 - BETAS[1]) * (gradient**2 - square)
        weights -= rate * (mean / (1 - BETAS[0]**step)) / (np.sqrt(square / (1 - BETAS[1]**step)) + EPSILON)
    return np.concatenate([weights, mean, square, [step]])


def fit_net(rows: DataFrame, x: Column, y: Column, inputs: int, seed: int, hidden: int = 2, width: int = 8, passes: int = 10, batch_size: int = 64,
            rate: float = 0.01, dropout: float = 0.2, pos_weight: float = 3.0, shard_rows: int = 1 << 16) -> np.ndarray:
    """Weights of a net with ``hidden`` layers of ``width`` units for the vectors ``x`` and targets ``y``."""
    sizes = [inputs, *[width] * hidden, 1]
    rows = rows.select(x.cast("array<double>").alias("x"), y.cast("double").alias("y"))
    rows = materialize(rows.withColumn("spot", F.xxhash64(F.lit(seed), "x", "y")), "net-rows")
    shards = max(1, -(-rows.count() // shard_rows))
    rows = rows.withColumn("shard", F.pmod("spot", F.lit(shards)).cast("int"))
    weights = starting_weights(sizes, seed)
    state = np.concatenate([weights, np.zeros(2 * len(weights) + 1)])
    step = passes if shards == 1 else 1  # a single shard has no others to be averaged with between passes
    for turn in range(0, passes, step or 1):
        def train(shard):
            shard = shard.sort_by("spot")
            data = shard["x"].combine_chunks().flatten().to_numpy().reshape(-1, inputs)
            number = shard["shard"][0].as_py()
            after = state
            for k in range(turn, turn + step):
                after = _train_pass(after, sizes, data, shard["y"].to_numpy(), [seed, k, number], batch_size, rate, dropout, pos_weight)
            return pa.table({"shard": pa.array([number], pa.int32()), "n": pa.array([shard.num_rows], pa.int64()), "state": pa.array([after.tolist()])})

        trained = rows.groupBy("shard").applyInArrow(train, "shard int, n bigint, state array<double>")
        # Summed in the order of the shards, so that rounding does not depend on which comes first.
        parts = trained.select("shard", "n", F.posexplode("state").alias("place", "value")).groupBy("place").agg(
            F.array_sort(F.collect_list(F.struct("shard", "n", "value"))).alias("parts"))
        total = lambda f: F.aggregate("parts", F.lit(0.0), lambda acc, p: acc + f(p))
        means = parts.select("place", (total(lambda p: p.n * p.value) / total(lambda p: p.n.cast("double"))).alias("mean")).orderBy("place").collect()
        state = np.array([m["mean"] for m in means]) if means else state
    return state[:len(weights)]


def with_logit(df: DataFrame, x: Column, weights: np.ndarray, sizes: list[int], name: str = "logit") -> DataFrame:
    """Add the net's logit for the vector ``x``, computed by column expressions."""
    df, net = df.withColumn("_units", x), layers(weights, sizes)
    for k, (w, b) in enumerate(net):
        units = [F.aggregate(F.zip_with("_units", F.array(*[F.lit(float(v)) for v in w[:, j]]), lambda a, c: a * c), F.lit(float(b[j])), lambda acc, v: acc + v)
                 for j in range(w.shape[1])]
        df = df.withColumn("_units", F.array(*[F.greatest(u, F.lit(0.0)) if k < len(net) - 1 else u for u in units]))
    return df.withColumn(name, F.col("_units")[0]).drop("_units")
