"""L2-penalised linear classifiers fitted by distributed Newton steps.

Objective per fold model f, with y in {-1, 1}, margin m = w.x + b on raw
features and the intercept penalised like a weight:

* logistic:      0.5 (|w|^2 + b^2) + sum ln(1 + exp(-y m))
* squared hinge: 0.5 (|w|^2 + b^2) + sum max(0, 1 - y m)^2

Both are strictly convex, so the minimiser is unique.  Each Newton iteration is
one Spark aggregation that returns, for every fold model at once, the loss,
gradient and (generalised) Hessian summed over that model's training rows
(rows whose ``kfold`` differs, as masked sums - rows are not copied).  Only
K x (d+1)^2 numbers reach the driver, which solves the small Newton system and
runs a backtracking line search.  Iteration stops when the Newton decrement is
below ``tol`` times the objective.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from foldcraft.operators.partials import sum_partials
from foldcraft.operators.training_set import TrainingSet


def _margin(theta: np.ndarray, features: list[str]) -> Column:
    expr = F.lit(float(theta[-1]))
    for j, name in enumerate(features):
        expr = expr + F.lit(float(theta[j])) * F.col(name)
    return expr


def _row_terms_np(kind: str, z: np.ndarray):
    """(loss, d loss / d z, d2 loss / d z2) per row, z = y * margin."""
    if kind == "logistic":
        loss = np.logaddexp(0.0, -z)
        p = np.exp(-np.logaddexp(0.0, z))          # sigmoid(-z), no overflow
        return loss, -p, p * (1.0 - p)
    if kind == "squared_hinge":
        slack = np.maximum(1.0 - z, 0.0)
        return slack * slack, -2.0 * slack, np.where(slack > 0, 2.0, 0.0)
    raise ValueError(f"unknown loss {kind!r}")


def _evaluate(ts: TrainingSet, kind: str, thetas: dict[int, np.ndarray], with_hessian: bool):
    """One pass: per fold model, loss sum, gradient and Hessian over its training rows.

    Each task reduces its rows to K x (1 + d + d^2) partial sums with NumPy; a
    row of fold g adds to every model f != g (a mask, not a copy).
    """
    feats = ts.features
    d = len(feats) + 1
    folds = list(thetas)
    theta_mat = np.column_stack([thetas[f] for f in folds])      # d x K
    block = 1 + d + d * d
    label = ts.label

    def partial(pdf):
        x = np.column_stack([pdf[feats].to_numpy(dtype=float), np.ones(len(pdf))])
        y = pdf[label].to_numpy(dtype=float) * 2.0 - 1.0
        kf = pdf["kfold"].to_numpy()
        z = (x @ theta_mat) * y[:, None]                        # n x K
        out = np.zeros(len(folds) * block)
        for i, f in enumerate(folds):
            m = kf != f
            loss, g1, h1 = _row_terms_np(kind, z[m, i])
            xm = x[m]
            base = i * block
            out[base] = loss.sum()
            out[base + 1:base + 1 + d] = xm.T @ (g1 * y[m])
            if with_hessian:
                out[base + 1 + d:base + block] = (xm.T @ (xm * h1[:, None])).ravel()
        return out

    sums = sum_partials(ts.rows, [*feats, label, "kfold"], partial, len(folds) * block)
    out = {}
    for i, f in enumerate(folds):
        base = i * block
        theta = thetas[f]
        obj = 0.5 * float(theta @ theta) + sums[base]
        grad = theta + sums[base + 1:base + 1 + d]
        hess = np.eye(d) + sums[base + 1 + d:base + block].reshape(d, d) if with_hessian \
            else None
        out[f] = (obj, grad, hess)
    return out


def fit_all_folds(ts: TrainingSet, kind: str, max_iter: int = 100, tol: float = 1e-12,
                  folds: list[int] | None = None) -> dict[int, np.ndarray]:
    """Fit one penalised linear model per fold; returns theta = (w..., b) per fold."""
    folds = list(range(ts.k)) if folds is None else folds
    d = len(ts.features) + 1
    theta = {f: np.zeros(d) for f in folds}
    state = _evaluate(ts, kind, theta, with_hessian=True)
    step = {f: 1.0 for f in folds}
    direction = {}
    active = set(folds)
    for f in folds:
        obj, grad, hess = state[f]
        direction[f] = -np.linalg.solve(hess, grad)
    for _ in range(max_iter):
        for f in list(active):
            obj, grad, _ = state[f]
            decrement = float(-grad @ direction[f])
            if decrement <= tol * max(abs(obj), 1.0):
                active.discard(f)
        if not active:
            break
        trial = {f: theta[f] + step[f] * direction[f] for f in active}
        res = _evaluate(ts, kind, trial, with_hessian=True)
        for f in list(active):
            obj, grad, _ = state[f]
            t_obj, t_grad, t_hess = res[f]
            slope = float(grad @ direction[f])
            if t_obj <= obj + 1e-4 * step[f] * slope or step[f] < 1e-10:
                theta[f] = trial[f]
                state[f] = res[f]
                step[f] = 1.0
                direction[f] = -np.linalg.solve(t_hess, t_grad)
            else:
                step[f] *= 0.5
    else:
        raise RuntimeError(f"folds {sorted(active)} did not converge in {max_iter} iterations")
    return theta


def objective(ts: TrainingSet, kind: str, thetas: dict[int, np.ndarray]) -> dict[int, float]:
    """Objective value of each fold model at the given parameters (one pass)."""
    return {f: v[0] for f, v in _evaluate(ts, kind, thetas, with_hessian=False).items()}


def heldout_margin(thetas: dict[int, np.ndarray], features: list[str]) -> Column:
    """Margin of each row under the model of its own fold."""
    expr = None
    for f, theta in thetas.items():
        m = _margin(theta, features)
        expr = F.when(F.col("kfold") == f, m) if expr is None else \
            expr.when(F.col("kfold") == f, m)
    return expr
