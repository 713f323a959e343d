"""One-hidden-layer neural-network regression on Spark.

The model has ``size`` logistic hidden units and one logistic output unit, so
its label must lie in (0, 1] (scale it by its maximum first).  It minimises

    sum_i c_i * (y_i - out_i)^2 + decay * sum(weights^2)

where ``c_i`` is the row's weight (a bootstrap multiplicity when tuning, else
1), starting from weights drawn uniformly in +-0.7 from a fixed seed.

A row may also have a ``level``, the value of one categorical feature: 0 is the
baseline and every other level an input of its own that is 1 on its rows and 0
elsewhere.  These inputs are never written out; a level only picks its weights.

Training is full-batch L-BFGS.  Each evaluation of the loss and gradient is
one Spark pass over the cached training rows: every task turns its rows into
a numpy matrix and returns one partial sum.  The sums are added up on the
executors; the Spark driver receives one array a pass and keeps the weights and
a short step history.  Many models (every tuning
candidate on every bootstrap resample) are advanced in the same pass, each
with its own line search, so tuning costs about as many passes as one fit.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from sensorcast.operators.reduction import from_blob, sum_arrays, to_blob
from sensorcast.session import checkpoint_root

# Tasks run this module's numpy code; ship it by value so executors need
# only numpy and pyarrow, not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INIT_RANGE = 0.7
HISTORY = 10


@dataclass(frozen=True)
class NetworkSpec:
    size: int
    decay: float
    resample: int | None = None  # index into the row-weight array; None weighs every row 1


@dataclass
class FittedNetwork:
    spec: NetworkSpec
    theta: np.ndarray
    mu: np.ndarray
    sd: np.ndarray
    loss: float
    iterations: int
    converged: bool
    trace: list = field(default_factory=list)
    levels: int = 0

    @property
    def size(self) -> int:
        return self.spec.size

    @property
    def decay(self) -> float:
        return self.spec.decay


def n_params(d: int, h: int) -> int:
    return d * h + h + h + 1


def unpack(theta: np.ndarray, d: int, h: int):
    w1 = theta[: d * h].reshape(d, h)
    b1 = theta[d * h: d * h + h]
    w2 = theta[d * h + h: d * h + 2 * h]
    b2 = theta[-1]
    return w1, b1, w2, b2


def _sigmoid(z):
    out = 0.5 * z
    np.tanh(out, out=out)
    out += 1.0
    out *= 0.5
    return out


def forward(x: np.ndarray, theta: np.ndarray, h: int, level: np.ndarray | None = None, levels: int = 0) -> np.ndarray:
    d = x.shape[1]
    w1, b1, w2, b2 = unpack(theta, d + levels, h)
    z = x @ w1[:d] + b1
    if levels:
        z += _level_weights(w1[d:])[level]
    return _sigmoid(_sigmoid(z) @ w2 + b2)


def _level_weights(weights: np.ndarray) -> np.ndarray:
    """A row of weights for each level, the baseline's being zero."""
    return np.concatenate([np.zeros((1, weights.shape[1])), weights])


def data_loss_grad(x: np.ndarray, y: np.ndarray, c: np.ndarray, theta: np.ndarray, h: int):
    """Weighted squared error and its gradient for one model (no decay term)."""
    d = x.shape[1]
    w1, b1, w2, b2 = unpack(theta, d, h)
    hidden = _sigmoid(x @ w1 + b1)
    out = _sigmoid(hidden @ w2 + b2)
    r = y - out
    loss = float(np.sum(c * r * r))
    d_out = -2.0 * c * r * out * (1.0 - out)
    g_w2 = hidden.T @ d_out
    g_b2 = d_out.sum()
    d_hidden = np.outer(d_out, w2) * hidden * (1.0 - hidden)
    g_w1 = x.T @ d_hidden
    g_b1 = d_hidden.sum(axis=0)
    return loss, np.concatenate([g_w1.ravel(), g_b1, g_w2, [g_b2]])


# Few enough rows for the intermediate results of all models to stay in a core's cache.
ROW_CHUNK = 1024


def group_loss_grad(x: np.ndarray, y: np.ndarray, c: np.ndarray, thetas: np.ndarray, h: int,
                    level: np.ndarray | None = None, levels: int = 0):
    """Weighted squared error and gradient of K same-size models at once.

    ``thetas`` is K x P, ``c`` is n x K (each model's row weights).  Rows are
    taken in chunks so memory stays bounded by the chunk, not the partition.
    With ``levels``, the result is that of a matrix ``x`` with as many more
    columns, one for each level from 1 on.
    """
    k_models, d = thetas.shape[0], x.shape[1] + levels
    w1 = thetas[:, : d * h].reshape(k_models, d, h)
    b1 = thetas[:, d * h: d * h + h]
    w2 = thetas[:, d * h + h: d * h + 2 * h]
    b2 = thetas[:, -1]
    w1_flat = w1.transpose(1, 0, 2).reshape(d, k_models * h)
    dense, by_level = w1_flat[: x.shape[1]], _level_weights(w1_flat[x.shape[1]:])
    loss = np.zeros(k_models)
    g_w1 = np.zeros((d, k_models * h))
    g_b1 = np.zeros((k_models, h))
    g_w2 = np.zeros((k_models, h))
    g_b2 = np.zeros(k_models)
    for start in range(0, x.shape[0], ROW_CHUNK):
        xc, yc, cc = x[start: start + ROW_CHUNK], y[start: start + ROW_CHUNK], c[start: start + ROW_CHUNK]
        z = xc @ dense
        if levels:
            at = level[start: start + ROW_CHUNK]
            z += by_level[at]
        z += b1.ravel()
        hidden = _sigmoid(z)
        out = _sigmoid(np.einsum("nkh,kh->nk", hidden.reshape(-1, k_models, h), w2) + b2[None, :])
        r = yc[:, None] - out
        loss += np.sum(cc * r * r, axis=0)
        d_out = -2.0 * cc * r * out * (1.0 - out)
        g_w2 += np.einsum("nkh,nk->kh", hidden.reshape(-1, k_models, h), d_out)
        g_b2 += d_out.sum(axis=0)
        # One column for each hidden unit of each model, as in ``hidden``.
        d_hidden = np.repeat(d_out, h, axis=1)
        d_hidden *= w2.ravel()
        d_hidden *= hidden
        d_hidden *= 1.0 - hidden
        g_b1 += d_hidden.sum(axis=0).reshape(k_models, h)
        g_w1[: x.shape[1]] += xc.T @ d_hidden
        if levels:
            order = np.argsort(at, kind="stable")
            by_row = d_hidden[order]
            seen, first = np.unique(at[order], return_index=True)
            # A sum for each level takes a fraction of the time of ``np.add.reduceat``.
            for one, start_at, end_at in zip(seen, first, [*first[1:], len(at)]):
                if one > 0:
                    g_w1[x.shape[1] + one - 1] += by_row[start_at:end_at].sum(axis=0)
    g_w1 = g_w1.reshape(d, k_models, h).transpose(1, 0, 2).reshape(k_models, d * h)
    grads = np.concatenate([g_w1, g_b1, g_w2, g_b2[:, None]], axis=1)
    return loss, grads


def _batches_to_arrays(batches, d: int, n_weights: int):
    xs, ys, ws, levels = [], [], [], []
    for b in batches:
        if b.num_rows == 0:
            continue
        if b.schema.names == ["block"]:
            for blob in b.column(0):
                block = from_blob(blob.as_py())
                xs.append(block[:, :d])
                ys.append(block[:, d])
                ws.append(block[:, d + 1: d + 1 + n_weights])
                if block.shape[1] > d + 1 + n_weights:
                    levels.append(block[:, -1].astype(np.int64))
            continue
        x = b.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, d)
        xs.append(x)
        ys.append(b.column("y").to_numpy(zero_copy_only=False))
        if n_weights:
            ws.append(b.column("w").flatten().to_numpy(zero_copy_only=False).reshape(-1, n_weights))
        if "level" in b.schema.names:
            levels.append(b.column("level").to_numpy(zero_copy_only=False))
    if not xs:
        return None
    x = np.vstack(xs)
    y = np.concatenate(ys)
    w = np.vstack(ws) if n_weights else np.ones((len(y), 1))
    return x, y, w, np.concatenate(levels) if levels else None


PARTS = "part long, numbers binary"


def _part(numbers: np.ndarray) -> pa.RecordBatch:
    """The row a task returns for :func:`sum_arrays`."""
    return pa.RecordBatch.from_arrays(
        [pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([to_blob(numbers)], pa.binary())], ["part", "numbers"])


def _weight_of(spec: NetworkSpec, w: np.ndarray) -> np.ndarray:
    return w[:, spec.resample] if spec.resample is not None else np.ones(w.shape[0])


class _Pass:
    """Evaluates many models' data loss and gradient in one Spark pass."""

    def __init__(self, data: DataFrame, d: int, n_weights: int, mu: np.ndarray, sd: np.ndarray, levels: int = 0):
        self.data, self.d, self.n_weights, self.levels = data, d, n_weights, levels
        self.mu, self.sd = mu, sd
        self.n_parts = data.rdd.getNumPartitions()

    def __call__(self, specs: list[NetworkSpec], thetas: list[np.ndarray]):
        d, nw, levels = self.d, self.n_weights, self.levels
        # The weights travel with the task; PySpark broadcasts a task payload
        # by itself once it exceeds its size threshold.
        payload = (self.mu, self.sd, list(specs), [np.asarray(t) for t in thetas])

        def run(batches):
            mu, sd, sp, th = payload
            arrays = _batches_to_arrays(batches, d, nw)
            if arrays is None:
                return
            x, y, w, level = arrays
            x = (x - mu) / sd
            losses = np.zeros(len(sp))
            grads = [None] * len(sp)
            for h in sorted({s.size for s in sp}):
                idx = [k for k, s in enumerate(sp) if s.size == h]
                c = np.stack([_weight_of(sp[k], w) for k in idx], axis=1)
                loss, g = group_loss_grad(x, y, c, np.stack([th[k] for k in idx]), h, level, levels)
                for j, k in enumerate(idx):
                    losses[k] = loss[j]
                    grads[k] = g[j]
            yield _part(np.concatenate([losses] + grads))

        total = sum_arrays(self.data.mapInArrow(run, PARTS), self.n_parts)
        sizes = [len(t) for t in thetas]
        if total is None:
            total = np.zeros(len(specs) + sum(sizes))
        losses = total[: len(specs)]
        grads, pos = [], len(specs)
        for n in sizes:
            grads.append(total[pos: pos + n])
            pos += n
        return losses, grads


def poisson_weights(seed: int, resamples: int, keys=("sensor", "date")) -> Column:
    """``resamples`` bootstrap multiplicities per row, Poisson(1) drawn from keyed hashes.

    A multiplicity of 0 leaves the row out of bag for that resample.  The
    draw for resample b is the keyed uniform of ``sampling.key_uniform`` with
    salt ``resample-<b>``, turned into a count by the Poisson(1) distribution
    function.  Written as one SQL expression to keep plan building cheap.
    """
    cdf, p, acc = [], math.exp(-1.0), 0.0
    for k in range(12):
        acc += p
        cdf.append(acc)
        p /= k + 1
    key = ", ".join(f"coalesce(CAST({k} AS STRING), '')" for k in keys)
    draws = []
    for b in range(resamples):
        digest = f"md5(concat_ws('|', '{int(seed)}', {key}, 'resample-{b}'))"
        u = f"(CAST(conv(substring({digest}, 1, 8), 16, 10) AS BIGINT) / {float(1 << 32)!r}D)"
        draws.append("CAST(" + " + ".join(f"(CASE WHEN {u} > {c!r}D THEN 1 ELSE 0 END)" for c in cdf) + " AS DOUBLE)")
    return F.expr("array(" + ", ".join(draws) + ")")


ROWS_PER_TASK = 8_192


def sized_for_passes(data: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Checkpoint and cache training rows in about one partition per
    ``rows_per_task`` rows, laid out by their content.

    Sums of floating-point numbers depend on their order, so rows are hashed
    and sorted by value: the same rows give the same fit whatever partitions
    they came in and however many cores there are.

    Every optimizer step is one pass over these rows, so a small training set
    should not pay for many near-empty tasks; a large one keeps one task per
    partition of that size.  The checkpoint (in the session's shared
    checkpoint folder) cuts the lineage, so a lost executor reloads its
    partition instead of recomputing the features.
    """
    n = data.count()
    target = max(1, math.ceil(n / rows_per_task))
    data = data.repartition(target, *data.columns).sortWithinPartitions(*data.columns)
    checkpoint_root(data.sparkSession)
    data = data.checkpoint().persist()
    data.count()
    return data


def standardizer(data: DataFrame, d: int) -> tuple[np.ndarray, np.ndarray]:
    """Per-feature mean and population standard deviation (1 where constant).

    Two passes, for the sums and for the squared deviations from the mean; each
    sends one array to the Spark driver.
    """
    n_parts = data.rdd.getNumPartitions()

    def summed(of) -> np.ndarray:
        def run(batches):
            arrays = _batches_to_arrays(batches, d, 0)
            if arrays is not None:
                yield _part(np.append(of(arrays[0]).sum(axis=0), len(arrays[0])))

        total = sum_arrays(data.select("x", F.lit(0.0).alias("y")).mapInArrow(run, PARTS), n_parts)
        return np.append(np.zeros(d), 1.0) if total is None else total

    totals = summed(lambda x: x)
    mean = totals[:-1] / totals[-1]
    squares = summed(lambda x: (x - mean) ** 2)
    sd = np.sqrt(squares[:-1] / squares[-1])
    return mean, np.where(sd > 0, sd, 1.0)


def _packed(data: DataFrame, d: int, n_weights: int) -> DataFrame:
    """Each partition's rows as number matrices (``block binary``: features, label, weights, level), in the same order.

    Every pass hands all rows to Python; as arrays in columns that takes longer than the networks themselves.
    """
    def run(batches):
        for b in batches:
            arrays = _batches_to_arrays([b], d, n_weights)
            if arrays is not None:
                x, y, w, level = arrays
                columns = [x, y, *([w] if n_weights else []), *([level] if level is not None else [])]
                yield pa.RecordBatch.from_arrays([pa.array([to_blob(np.column_stack(columns))], pa.binary())], ["block"])

    return data.mapInArrow(run, "block binary")


@dataclass
class TrainingRows:
    """Rows packed for repeated passes, with the scaling of their features."""

    data: DataFrame
    d: int
    n_weights: int
    mu: np.ndarray
    sd: np.ndarray


def training_rows(data: DataFrame) -> TrainingRows:
    """Lay out ``data`` (``x array<double>, y double`` and, if given, ``w array<double>`` and ``level int``).

    Everything that depends on the order of rows is computed on this layout, so
    the same rows give the same fits wherever they came from.
    """
    first = data.first()
    d, n_weights = len(first.x), len(first.w) if "w" in data.columns else 0
    data = sized_for_passes(data.select("x", "y", *(c for c in ("w", "level") if c in data.columns)))
    mu, sd = standardizer(data, d)
    packed = _packed(data, d, n_weights).persist()
    packed.count()
    data.unpersist()
    return TrainingRows(packed, d, n_weights, mu, sd)


def fit_networks(
    data: DataFrame | TrainingRows,
    specs: list[NetworkSpec],
    seed: int = 42,
    max_iter: int = 100,
    abstol: float = 1e-4,
    reltol: float = 1e-8,
    levels: int = 0,
) -> list[FittedNetwork]:
    """Fit every spec on ``data`` (``x array<double>, y double`` and, for
    resampled specs, ``w array<double>``) with one batched L-BFGS run.

    ``levels`` is the largest ``level`` a row can have, also one to be predicted.
    """
    rows = data if isinstance(data, TrainingRows) else training_rows(data)
    d, mu, sd = rows.d, rows.mu, rows.sd
    evaluate = _Pass(rows.data, d, rows.n_weights, mu, sd, levels)

    m = len(specs)
    theta = []
    for k, s in enumerate(specs):
        rng = np.random.default_rng([seed, s.size, k])
        theta.append(rng.uniform(-INIT_RANGE, INIT_RANGE, n_params(d + levels, s.size)))
    decay = np.array([s.decay for s in specs])

    def total(losses, grads, thetas, idx):
        f = [losses[j] + decay[i] * float(thetas[j] @ thetas[j]) for j, i in enumerate(idx)]
        g = [grads[j] + 2.0 * decay[i] * thetas[j] for j, i in enumerate(idx)]
        return f, g

    losses, grads = evaluate(specs, theta)
    f, g = total(losses, grads, theta, range(m))
    f, g = list(f), list(g)
    hist = [[] for _ in range(m)]
    iters = [0] * m
    done = [False] * m
    converged = [False] * m
    trace = [[f[i]] for i in range(m)]
    step = [None] * m
    direction = [None] * m
    slope = [0.0] * m
    halvings = [0] * m

    def new_direction(i):
        q = g[i].copy()
        alphas = []
        for s_, y_, rho in reversed(hist[i]):
            a = rho * (s_ @ q)
            alphas.append(a)
            q -= a * y_
        if hist[i]:
            s_, y_, _ = hist[i][-1]
            q *= (s_ @ y_) / (y_ @ y_)
        for (s_, y_, rho), a in zip(hist[i], reversed(alphas)):
            b = rho * (y_ @ q)
            q += (a - b) * s_
        dvec = -q
        if dvec @ g[i] >= 0:
            hist[i].clear()
            dvec = -g[i]
        direction[i] = dvec
        slope[i] = float(dvec @ g[i])
        gn = float(np.linalg.norm(g[i]))
        step[i] = 1.0 if hist[i] else min(1.0, 1.0 / max(gn, 1e-12))
        halvings[i] = 0

    for i in range(m):
        if f[i] < abstol:
            done[i] = converged[i] = True
        else:
            new_direction(i)

    while not all(done):
        active = [i for i in range(m) if not done[i]]
        # A model whose last step failed tries the next four halvings at once
        # and takes the largest that passes: the same step sequential halving
        # would reach, in fewer passes.
        trials = [(i, step[i] * 0.5 ** k) for i in active for k in range(1 if halvings[i] == 0 else 4)]
        points = [theta[i] + t * direction[i] for i, t in trials]
        losses, grads = evaluate([specs[i] for i, _ in trials], points)
        ft, gt = total(losses, grads, points, [i for i, _ in trials])
        by_model: dict[int, list[int]] = {}
        for j, (i, _) in enumerate(trials):
            by_model.setdefault(i, []).append(j)
        for i, js in by_model.items():
            ok = [j for j in js if ft[j] <= f[i] + 1e-4 * trials[j][1] * slope[i]]
            if ok:
                j = ok[0]
                s_vec, y_vec = points[j] - theta[i], gt[j] - g[i]
                sy = float(s_vec @ y_vec)
                if sy > 1e-12:
                    hist[i].append((s_vec, y_vec, 1.0 / sy))
                    if len(hist[i]) > HISTORY:
                        hist[i].pop(0)
                previous = f[i]
                theta[i], f[i], g[i] = points[j], ft[j], gt[j]
                iters[i] += 1
                trace[i].append(f[i])
                if f[i] < abstol or previous - f[i] <= reltol * (abs(previous) + reltol):
                    done[i] = converged[i] = True
                elif iters[i] >= max_iter:
                    done[i] = True
                else:
                    new_direction(i)
            else:
                step[i] = trials[js[-1]][1] * 0.5
                halvings[i] += len(js)
                if halvings[i] > 40:
                    done[i] = converged[i] = True
    if rows is not data:
        rows.data.unpersist()
    return [FittedNetwork(specs[i], theta[i], mu, sd, f[i], iters[i], converged[i], trace[i], levels) for i in range(m)]


def predict(model: FittedNetwork, df: DataFrame, features: str = "x", out: str = "fitted") -> DataFrame:
    """Add the network's output in (0, 1) as ``out``; the forward pass runs in numpy per batch."""
    d = len(model.mu)
    h, levels = model.size, model.levels
    theta, mu, sd = model.theta, model.mu, model.sd
    names = df.columns
    schema = StructType(list(df.schema.fields) + [StructField(out, DoubleType())])

    def run(batches):
        for b in batches:
            if b.num_rows == 0:
                continue
            x = b.column(features).flatten().to_numpy(zero_copy_only=False).reshape(-1, d)
            level = b.column("level").to_numpy(zero_copy_only=False) if levels else None
            o = forward((x - mu) / sd, theta, h, level, levels)
            cols = [b.column(n) for n in names] + [pa.array(o, pa.float64())]
            yield pa.RecordBatch.from_arrays(cols, names + [out])

    return df.mapInArrow(run, schema)


def oob_rmse(models: list[FittedNetwork], rows: TrainingRows) -> list[float]:
    """Each resampled model's RMSE on its out-of-bag rows (multiplicity 0)."""
    d, n_weights = rows.d, rows.n_weights
    params = [(m.spec, m.theta, m.mu, m.sd, m.levels) for m in models]

    def run(batches):
        arrays = _batches_to_arrays(batches, d, n_weights)
        if arrays is None:
            return
        x, y, w, level = arrays
        sums = np.zeros((len(params), 2))
        for k, (s, theta, mu, sd, levels) in enumerate(params):
            mask = w[:, s.resample] == 0
            if not mask.any():
                continue
            o = forward((x[mask] - mu) / sd, theta, s.size, level[mask] if levels else None, levels)
            sums[k] = [float(np.sum((y[mask] - o) ** 2)), float(mask.sum())]
        yield _part(sums.ravel())

    total = sum_arrays(rows.data.mapInArrow(run, PARTS), rows.data.rdd.getNumPartitions())
    total = np.zeros((len(models), 2)) if total is None else total.reshape(-1, 2)
    return [math.sqrt(s / n) if n > 0 else float("nan") for s, n in total]


SIZES = (1, 3, 5)
DECAYS = (0.0, 1e-4, 0.1)


@dataclass
class Tuning:
    table: DataFrame  # size, decay, rmse_mean, rmse_sd, chosen
    best: NetworkSpec
    models: list


def tune(train: DataFrame, sizes=SIZES, decays=DECAYS, resamples: int = 25, seed: int = 42,
         max_iter: int = 100, keys=("sensor", "date"), levels: int = 0) -> Tuning:
    """Score every (size, decay) by mean out-of-bag RMSE over bootstrap resamples.

    ``train`` has the key columns, ``x``, ``y`` and, with ``levels``, ``level``.
    All candidates on all resamples are fitted together (see
    :func:`fit_networks`).  The lowest mean wins; ties go to the smaller size,
    then the smaller decay.
    """
    features = ["x", "y", *(["level"] if levels else [])]
    data = training_rows(train.select(*features, poisson_weights(seed, resamples, keys).alias("w")))
    specs = [NetworkSpec(s, float(dc), b) for s in sizes for dc in decays for b in range(resamples)]
    models = fit_networks(data, specs, seed, max_iter, levels=levels)
    scores = oob_rmse(models, data)
    data.data.unpersist()
    rows = []
    for s in sizes:
        for dc in decays:
            vals = np.array([r for m, r in zip(models, scores) if m.size == s and m.decay == float(dc)
                             and not math.isnan(r)])
            mean = float(vals.mean()) if len(vals) else float("nan")
            sdv = float(vals.std(ddof=1)) if len(vals) > 1 else float("nan")
            rows.append((int(s), float(dc), mean, sdv))
    best = min(rows, key=lambda r: (math.inf if math.isnan(r[2]) else r[2], r[0], r[1]))
    table = train.sparkSession.createDataFrame(
        [(s, dc, m, sdv, (s, dc) == (best[0], best[1])) for s, dc, m, sdv in rows],
        "size int, decay double, rmse_mean double, rmse_sd double, chosen boolean",
    )
    return Tuning(table, NetworkSpec(best[0], best[1]), models)
