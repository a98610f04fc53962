"""Feature sets without reference SQL, against direct pandas computations per symbol."""

import os

import numpy as np

from tidemark.operators import features as fe
from tidemark.plans.common import bars


def test_extended_features_channels_and_volume(spark, data_dir):
    b = bars(spark, os.path.join(data_dir, "sf0.001"))
    pdf = b.toPandas()
    got = fe.extended_features(b).toPandas().set_index(["symbol", "bar_date"])
    for sym, p in pdf.groupby("symbol"):
        p = p.sort_values("bar_date").reset_index(drop=True)
        v = p.volume.fillna(0).astype(float)
        res, sup = p.close.rolling(20).max(), p.close.rolling(20).min()
        ratio = v / v.rolling(20).mean()
        r = p.close / p.close.shift(1) - 1
        for i in range(49, len(p)):
            g = got.loc[(sym, p.bar_date[i])]
            assert abs(g.dist_resistance_20 - (p.close[i] - res[i]) / res[i]) < 1e-9
            assert abs(g.dist_support_20 - (p.close[i] - sup[i]) / sup[i]) < 1e-9
            assert abs(g.volume_ratio_20 - (ratio[i] if np.isfinite(ratio[i]) else 0.0)) < 1e-9
            assert abs(g.volatility_20 - r.rolling(20).std().iloc[i]) < 1e-9


def test_model_features_warm_up_defaults(spark, data_dir):
    b = bars(spark, os.path.join(data_dir, "sf0.001"))
    first = fe.model_features(b).orderBy("symbol", "bar_date").first()
    assert first.rsi == 50.0 and first.williams_r == -50.0 and first.volatility_20d == 0.2
    assert first.sma_20 == first.current_price and first.bollinger_position == 0.5
    assert len(fe.MODEL_FEATURES) == 39
