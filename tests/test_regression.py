"""The elastic-net fit against the exact minimiser of its objective, computed
independently by coordinate descent on the test's copy of the rows."""

from __future__ import annotations

import numpy as np
import pytest

from panelcraft.plans import regression


def exact_minimiser(X: np.ndarray, y: np.ndarray, l1: float = 0.24, l2: float = 0.03):
    """Minimise mean(r^2)/2 + l1*sum(s_j|b_j|) + (l2/s_y)*sum((s_j b_j)^2) with a free intercept."""
    n, w = X.shape
    sx, sy = X.std(axis=0), y.std()
    live = sx > 0
    Z = np.zeros_like(X)
    Z[:, live] = (X[:, live] - X[:, live].mean(0)) / sx[live]
    yc = y - y.mean()
    g = np.zeros(w)
    r = yc.copy()
    for _ in range(2000):
        before = g.copy()
        for j in np.flatnonzero(live):
            r += Z[:, j] * g[j]
            rho = Z[:, j] @ r / n
            g[j] = np.sign(rho) * max(abs(rho) - l1, 0.0) / (1.0 + 2 * l2 / sy)
            r -= Z[:, j] * g[j]
        if np.max(np.abs(g - before)) < 1e-12:
            break
    beta = np.zeros(w)
    beta[live] = g[live] / sx[live]
    return beta, y.mean() - X.mean(0) @ beta


@pytest.fixture(scope="module")
def fitted(spark, sf):
    f = regression.fit(spark, sf)
    rows = f.training.select("label", "indices", "values").collect()
    X = np.zeros((len(rows), f.width))
    for i, r in enumerate(rows):
        for j, v in zip(r.indices, r["values"]):
            X[i, j - 1] = v
    y = np.array([r.label for r in rows])
    return f, X, y


def test_coefficients_match_the_exact_minimiser(fitted):
    f, X, y = fitted
    beta, intercept = exact_minimiser(X, y)
    got = np.array(f.model.coefficients)
    tolerance = np.maximum(0.01 * np.abs(beta), 0.001)
    assert np.all(np.abs(got - beta) <= tolerance)
    assert abs(f.model.intercept - intercept) <= max(0.01 * abs(intercept), 0.001)


def test_metrics_match_their_definitions(spark, sf, fitted):
    f, X, y = fitted
    residual = y - (X @ np.array(f.model.coefficients) + f.model.intercept)
    rmse = regression.rmse(spark, sf).first().rmse
    r2 = regression.r2(spark, sf).first().r2
    assert rmse == pytest.approx(np.sqrt(np.mean(residual ** 2)), rel=1e-9)
    assert r2 == pytest.approx(1 - np.mean(residual ** 2) / y.var(), rel=1e-9)


def test_objective_never_rises(spark, sf):
    history = [r.objective for r in regression.objective_history(spark, sf).orderBy("iteration").collect()]
    iterations = regression.iteration_count(spark, sf).first().iterations
    assert 1 <= iterations <= 10
    assert all(b <= a + 1e-12 for a, b in zip(history, history[1:]))


def test_report_rows(spark, sf, fitted):
    f, _, _ = fitted
    report = regression.training_report(spark, sf)
    names = [r.name for r in report.collect()]
    assert names.count("coefficient") == f.width
    assert names.count("intercept") == names.count("rmse") == names.count("r2") == 1


def test_residuals_are_keyed_by_line(spark, sf, fitted):
    f, X, y = fitted
    res = regression.residuals(spark, sf)
    assert res.count() == len(y)
    assert res.select("line_id").distinct().count() == len(y)


def test_penalties_are_tuned_over_all_lines(spark, sf, fitted):
    """Each pair's error against exact minimisers of the other folds, and one best pair."""
    f, X, y = fitted
    fold = np.array([r.line_id % 5 for r in f.training.select("line_id", "label", "indices", "values").collect()])
    found = regression.tuned_penalties(spark, sf).collect()
    assert len(found) == 6 and sum(row.best for row in found) == 1
    assert min(found, key=lambda row: row.rmse).best
    for row in found:
        l1, l2 = row.reg_param * row.elastic_net_param, row.reg_param * (1 - row.elastic_net_param) / 2
        errors = []
        for k in range(5):
            beta, intercept = exact_minimiser(X[fold != k], y[fold != k], l1, l2)
            errors.append(y[fold == k] - X[fold == k] @ beta - intercept)
        assert row.rmse == pytest.approx(np.sqrt(np.mean(np.concatenate(errors) ** 2)), rel=0.01)


def test_returned_coefficients_are_those_of_the_exact_minimiser(spark, sf, fitted):
    """Order and values of the rows that the jobs return, not only of the model."""
    _, X, y = fitted
    beta, intercept = exact_minimiser(X, y)
    near = lambda got, wanted: abs(got - wanted) <= max(0.01 * abs(wanted), 0.001)
    rows = {row.term: row.value for row in regression.coefficient_rows(spark, sf).collect()}
    assert len(rows) == len(beta) + 1 and near(rows["intercept"], intercept)
    assert all(near(rows[f"f{j}"], b) for j, b in enumerate(beta, start=1))
    vector = regression.coefficient_vector(spark, sf).first()
    assert vector.num_features == len(vector.coefficients) == len(beta)
    assert all(near(got, b) for got, b in zip(vector.coefficients, beta, strict=True))
