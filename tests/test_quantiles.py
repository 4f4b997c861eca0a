"""The exact quantile agrees with numpy, also when the value range has to be narrowed."""

import numpy as np
import pytest

from rowvet.operators.quantiles import exact_quantile


@pytest.mark.parametrize("max_distinct", [1_000_000, 50])
@pytest.mark.parametrize("q", [0.0, 0.5, 0.95, 1.0])
def test_matches_numpy(spark, q, max_distinct):
    # Made-up values with ties and a null.
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.normal(0, 1, 4000), np.full(500, 2.5), rng.integers(0, 20, 1000).astype(float)])
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double")
    got = exact_quantile(df, "x", q, max_distinct=max_distinct, accuracy=100)
    assert got == pytest.approx(float(np.quantile(values, q)), rel=1e-12, abs=1e-12)
