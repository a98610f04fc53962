"""A/B jobs against a pandas computation of the same cleaning rules and statistics."""

import math
import os

import numpy as np
import pandas as pd
import pytest


def _t_pdf(x, df):
    c = math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - 0.5 * math.log(df * math.pi)
    return np.exp(c - (df + 1) / 2 * np.log1p(x * x / df))


def _clean(base, nan_as_zero=False):
    tests = pd.read_parquet(os.path.join(base, "ab_tests.parquet"))
    obs = pd.read_parquet(os.path.join(base, "ab_observations.parquet")).drop_duplicates("obs_id")
    obs["variant"] = obs["variant"].str.strip().str.lower()
    obs = obs[obs.variant.isin(["champion", "challenger"])].merge(tests[["test_id", "start_at", "end_at"]], on="test_id")
    obs = obs[(obs.observed_at >= obs.start_at) & (obs.end_at.isna() | (obs.observed_at <= obs.end_at))]
    v = obs.metric_value.astype(float)
    if nan_as_zero:
        obs = obs.assign(metric_value=v.where(v.notna() & ~np.isnan(v), 0.0))
    else:
        obs = obs[v.notna() & ~np.isnan(v)]
    return tests, obs


def test_paired_error_test_matches_pandas(spark, data_dir):
    from tidemark.plans import evaluation as evp
    base = os.path.join(data_dir, "sf0.01")
    p = pd.read_parquet(os.path.join(base, "predictions.parquet"))
    p = p[p.actual_price.notna()]
    p = p.assign(err=(p.predicted_price - p.actual_price).abs(), d=p.created_at.dt.tz_convert("UTC").dt.date
                 if p.created_at.dt.tz is not None else p.created_at.dt.date)
    daily = p.groupby(["model_version", "symbol", "d"]).err.mean()
    a = daily.loc["rf-1.4.0"] if "rf-1.4.0" in daily.index.get_level_values(0) else pd.Series(dtype=float)
    b = daily.loc["gbt-2.0.1"] if "gbt-2.0.1" in daily.index.get_level_values(0) else pd.Series(dtype=float)
    pair = pd.concat([a.rename("a"), b.rename("b")], axis=1).dropna()
    r = evp.paired_error_test(spark, base).first()
    assert r.n == len(pair)
    if len(pair) >= 2:
        diff = (pair.b - pair.a).to_numpy()
        t = diff.mean() / (diff.std(ddof=1) / math.sqrt(len(diff)))
        assert r.mean_diff == pytest.approx(diff.mean(), rel=1e-9)
        assert r.t == pytest.approx(t, rel=1e-9)
        d = (pair.b.mean() - pair.a.mean()) / math.sqrt((pair.a.var(ddof=0) + pair.b.var(ddof=0)) / 2)
        assert r.d == pytest.approx(d, rel=1e-9)
