"""Per-series least-squares fits, solved in Arrow batches per symbol.

A symbol's daily rows are bounded by the calendar (about 252 a year), so each
group is small at any data volume; Spark shuffles rows to their symbol and the
solve runs on the group with NumPy's minimum-norm least squares.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from .forests import dealt_by_symbol
from .trees import forest_predictions


def _lstsq(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    a = np.column_stack([np.ones(len(x)), x])
    coef, *_ = np.linalg.lstsq(a, y, rcond=None)
    return coef


def fit_per_symbol(rows: DataFrame, features: list[str], target: str, min_train: int = 10) -> DataFrame:
    """Fit on 'train' rows and score 'test' rows (column ``split``) per symbol."""
    cols = ["symbol", "split", *features, target]

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        tr = pdf[pdf["split"] == "train"]
        te = pdf[pdf["split"] == "test"]
        if len(tr) < min_train or len(te) < 1:
            return pd.DataFrame(columns=["symbol", "n_train", "n_test", "intercept", "coefficients",
                                         "test_rmse", "test_r2"])
        coef = _lstsq(tr[features].to_numpy(float), tr[target].to_numpy(float))
        pred = coef[0] + te[features].to_numpy(float) @ coef[1:]
        y = te[target].to_numpy(float)
        sse = float(np.sum((y - pred) ** 2))
        sst = float(np.sum((y - y.mean()) ** 2))
        return pd.DataFrame({"symbol": [pdf["symbol"].iloc[0]], "n_train": [len(tr)], "n_test": [len(te)],
                             "intercept": [float(coef[0])], "coefficients": [[float(c) for c in coef[1:]]],
                             "test_rmse": [float(np.sqrt(sse / len(y)))],
                             "test_r2": [1.0 - sse / sst if sst > 0 else None]})

    schema = ("symbol string, n_train long, n_test long, intercept double, coefficients array<double>, "
              "test_rmse double, test_r2 double")
    return rows.select(*cols).groupBy("symbol").applyInPandas(fit, schema)


def _fit_scores(y: np.ndarray, pred: np.ndarray) -> dict:
    e = y - pred
    sse, sst = float(np.sum(e**2)), float(np.sum((y - y.mean()) ** 2))
    return {"r2": 1.0 - sse / sst if sst > 0 else None, "mse": sse / len(y), "mae": float(np.mean(np.abs(e))),
            "rmse": float(np.sqrt(sse / len(y)))}


def split_scores(rows: DataFrame, features: list[str], target: str, min_train: int = 10,
                 trees: int = 100, depth: int = 10) -> DataFrame:
    """Fit of a linear model and a regression forest per symbol, on its 'train' and its 'test' rows."""
    names = [f"{split}_{m}" for m in ("r2", "mse", "mae", "rmse") for split in ("train", "test")]
    schema = "symbol string, model string, n_train long, n_test long, " + ", ".join(f"{n} double" for n in names)

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        parts = [pdf[pdf["split"] == s] for s in ("train", "test")]
        (x, x_test), (y, y_test) = ([p[c].to_numpy(float) for p in parts] for c in (features, target))
        if len(y) < min_train or len(y_test) < 1:
            return pd.DataFrame(columns=["symbol", "model", "n_train", "n_test", *names])
        coef = _lstsq(x, y)
        forest = forest_predictions(x, y, np.vstack([x, x_test]), trees, depth)
        fits = {"linear": (coef[0] + x @ coef[1:], coef[0] + x_test @ coef[1:]),
                "random_forest": (forest[: len(y)], forest[len(y) :])}
        out = []
        for model, (on_train, on_test) in fits.items():
            train, test = _fit_scores(y, on_train), _fit_scores(y_test, on_test)
            out.append({"symbol": pdf["symbol"].iloc[0], "model": model, "n_train": len(y), "n_test": len(y_test),
                        **{f"train_{k}": v for k, v in train.items()}, **{f"test_{k}": v for k, v in test.items()}})
        return pd.DataFrame(out).astype({n: float for n in names})

    return dealt_by_symbol(rows.select("symbol", "split", *features, target)).groupBy("symbol").applyInPandas(score, schema)


def walk_forward(rows: DataFrame, features: list[str], target: str, order: str = "bar_date",
                 start: int = 252) -> DataFrame:
    """For each row i >= ``start`` of a symbol, fit on rows 0..i-1 and predict row i.

    The rows so far are kept as the triangular factor of their matrix, which takes in one row at a
    time and has the same least-squares solution.
    """
    cols = ["symbol", order, *features, target]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort").reset_index(drop=True)
        x = pdf[features].to_numpy(float)
        y = pdf[target].to_numpy(float)
        z = np.column_stack([np.ones(len(x)), x, y])
        factor, preds, idx = np.linalg.qr(z[:start], "r"), [], []
        for i in range(start, len(pdf)):
            if i > start:
                factor = np.linalg.qr(np.vstack([factor, z[i - 1]]), "r")
            if np.isnan(y[i]):
                continue
            try:
                coef = np.linalg.lstsq(factor[:, :-1], factor[:, -1], rcond=np.finfo(float).eps * max(i, z.shape[1] - 1))[0]
                p = float(coef[0] + x[i] @ coef[1:])
                if not np.isfinite(p):
                    p = 0.0
            except np.linalg.LinAlgError:
                p = 0.0
            preds.append(p)
            idx.append(i)
        out = pdf.loc[idx, ["symbol", order]].copy()
        out["predicted_return"] = preds
        out["actual_return"] = y[idx]
        return out

    schema = f"symbol string, {order} date, predicted_return double, actual_return double"
    return rows.select(*cols).groupBy("symbol").applyInPandas(run, schema)
