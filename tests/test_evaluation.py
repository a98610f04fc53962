"""Evaluation jobs without reference SQL, against pandas computations."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from tidemark.plans import evaluation as evp


def test_scorecard_parts_are_clipped(spark, data_dir):
    rows = evp.model_scorecard(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert rows
    for r in rows:
        for v in (r.stat, r.business, r.ops):
            assert 0.0 <= v <= 1.0
        assert r.tier in ("champion", "winning", "acceptable", "poor")
