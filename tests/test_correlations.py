"""Tests for pairwise correlations computed from matrix products, with pandas as the reference."""

import numpy as np
import pandas as pd

from tests.support import assert_rows_equal
from wavepool.operators.correlations import compute_pairwise_correlations

SCHEMA = "cell string, items array<string>, values array<double>"


def test_correlations_use_pairwise_complete_observations(spark):
    rng = np.random.default_rng(4)
    answers = pd.DataFrame(rng.integers(0, 10, (400, 12)) / 10).add_prefix("item")
    answers = answers.mask(rng.random(answers.shape) < 0.3)
    non_null_answers = (row.dropna() for _, row in answers.iterrows())
    rows = [(None, list(row.index), row.tolist()) for row in non_null_answers]
    corr = answers.corr()
    pair_counts = answers.notna().T.astype(int) @ answers.notna()
    expected = [
        (None, a, b, int(pair_counts[a][b]), float(corr[a][b]))
        for a in answers
        for b in answers
        if a < b
    ]
    assert_rows_equal(
        compute_pairwise_correlations(spark.createDataFrame(rows, SCHEMA), ["cell"]),
        expected,
    )


def test_constant_item_has_undefined_correlation_despite_rounding_error(spark):
    values_expr = "array(0.1d, 7.7d, double(id % 2), double(id = 0)) values"
    df = spark.range(0, 200_000, numPartitions=2).selectExpr(
        "array('a', 'b', 'c', 'd') items", values_expr
    )
    defined_pairs_df = (
        compute_pairwise_correlations(df, []).dropna().select("var_a", "var_b")
    )
    assert_rows_equal(defined_pairs_df, [("c", "d")])
