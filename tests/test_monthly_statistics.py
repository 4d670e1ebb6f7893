"""Test raking, quantiles, bootstrapping and regression against NumPy reference computations."""

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    NO_BROADCAST_SETTINGS,
    assert_rows_equal,
    read_input_rows,
    settings,
    write_inputs,
)
from wavepool.operators.bootstrap import bootstrap_means
from wavepool.plans import monthly

COUNTRY_ROW = ("PL", "Pallony", "east", 900, 0.52, 0.3, 0.35)


@pytest.fixture(params=["sample_dir", "rough_dir"])
def input_dir(request):
    return request.getfixturevalue(request.param)


def read_interviews(input_dir):
    interviews_pdf = pd.DataFrame(
        read_input_rows(input_dir, "interviews")
    ).drop_duplicates("interview_id")
    weight = interviews_pdf.weight.astype(float)
    return interviews_pdf.assign(
        w=weight.where(np.isfinite(weight) & (weight > 0), 1.0)
    )


def iter_cells(pdf, keys=("survey_round", "country")):
    for _, cell in pdf.groupby(list(keys), dropna=False):
        yield tuple(cell[name].tolist()[0] for name in keys), cell


def test_raking_matches_iterative_proportional_fitting(spark, input_dir, store):
    population = {
        row["country"]: row for row in read_input_rows(input_dir, "countries")
    }
    interviews_pdf = read_interviews(input_dir).query(
        "sex in (1, 2) and 15 <= age <= 120"
    )
    expected, unraked_cells = [], []
    for key, cell in iter_cells(
        interviews_pdf[interviews_pdf.country.isin(population)]
    ):
        female, young, old = (
            population[key[1]][f"{name}_share"] for name in ("female", "young", "old")
        )
        sex = cell.sex.to_numpy(int) - 1
        age_band = np.digitize(cell.age, [35, 55])
        margins = [
            (sex, [1 - female, female]),
            (age_band, [young, round(1 - young - old, 12), old]),
        ]
        if (
            len(set(zip(sex, age_band))) == 6
            and min(min(shares) for _, shares in margins) > 0
        ):
            raked_weights = cell.w.to_numpy()
            for group, shares in margins * 500:
                raked_weights = (
                    raked_weights
                    * (
                        len(cell) * np.array(shares) / np.bincount(group, raked_weights)
                    )[group]
                )
        else:
            raked_weights = [None] * len(cell)
            unraked_cells.append(key)
        expected += [
            (interview_id, *key, weight)
            for interview_id, weight in zip(cell.interview_id, raked_weights)
        ]
    assert_rows_equal(monthly.rake_weights(spark, input_dir, store.root), expected)
    assert_rows_equal(store.read("raked_weights"), expected)
    assert_rows_equal(
        store.read("unraked_cells").select("survey_round", "country"), unraked_cells
    )


def test_raking_matches_margins_when_iterative_fitting_converges_slowly(
    spark, tmp_path
):
    weights = {
        (1, 20): 1e9,
        (1, 40): 1e-9,
        (1, 60): 1e-9,
        (2, 20): 1e-9,
        (2, 40): 1e9,
        (2, 60): 1e6,
    }
    rows = [
        {
            "interview_id": n,
            "survey_round": 1,
            "country": "PL",
            "sex": sex,
            "age": age,
            "weight": weight,
        }
        for n, ((sex, age), weight) in enumerate(weights.items())
    ]
    raked_df = monthly.rake_weights(
        spark, write_inputs(tmp_path, interviews=rows, countries=[COUNTRY_ROW])
    )
    shares = (
        np.reshape([row.raked_weight for row in sorted(raked_df.collect())], (2, 3)) / 6
    )
    assert shares.sum(axis=1) == pytest.approx([0.48, 0.52], abs=1e-12)
    assert shares.sum(axis=0) == pytest.approx([0.3, 0.35, 0.35], abs=1e-12)


def test_weight_quantiles_are_within_rank_error_tolerance(spark, input_dir):
    stats_by_cell = {
        row[:2]: row[2:]
        for row in monthly.approx_weight_quantiles(spark, input_dir).collect()
    }
    for key, cell in iter_cells(read_interviews(input_dir).query("weight == w")):
        weights = np.sort(cell.w)
        n, min_weight, *quantiles, max_weight = stats_by_cell.pop(key)
        assert (n, min_weight, max_weight) == (len(weights), weights[0], weights[-1])
        for p, quantile in zip((0.01, 0.5, 0.99), quantiles):
            assert (
                min(abs(np.flatnonzero(weights == quantile) + 1 - p * n))
                <= 0.001 * n + 1
            )
    assert not stats_by_cell


def test_bootstrap_matches_linearized_standard_error(spark, input_dir):
    stats_by_cell = {
        row[:2]: row[2:]
        for row in monthly.bootstrap_scale_intervals(spark, input_dir).collect()
    }
    for key, cell in iter_cells(read_interviews(input_dir).query("1 <= lr <= 10")):
        n, mean, se, ci_low, ci_high = stats_by_cell.pop(key)
        assert (n, mean) == (
            len(cell),
            pytest.approx(np.average(cell.lr, weights=cell.w)),
        )
        assert (se is None) == (ci_low is None) == (ci_high is None) == (n == 1)
        if n >= 50:
            expected_se = np.linalg.norm(cell.w * (cell.lr - mean)) / cell.w.sum()
            assert se == pytest.approx(expected_se, rel=0.25)
            assert (ci_low, ci_high) == pytest.approx(
                (mean - 1.96 * expected_se, mean + 1.96 * expected_se), abs=expected_se
            )
    assert not stats_by_cell


def test_bootstrap_depends_on_seed_but_not_row_order(spark):
    df = spark.range(700).selectExpr(
        "id", "nullif(id % 2, 0) cell", "1 + id % 5 weight", "id % 7 x"
    )
    baseline_rows = bootstrap_means(df.coalesce(1), "x", ["cell"], ["id"]).collect()
    with settings(spark, NO_BROADCAST_SETTINGS):
        assert_rows_equal(
            bootstrap_means(df.repartition(5, "x"), "x", ["cell"], ["id"]),
            baseline_rows,
        )
    reseeded_rows = bootstrap_means(df, "x", ["cell"], ["id"], seed=1).collect()
    assert {round(row.se, 9) for row in reseeded_rows}.isdisjoint(
        round(row.se, 9) for row in baseline_rows
    )


def test_regression_matches_weighted_least_squares_on_all_rows(spark, input_dir):
    complete_case_filter = (
        "1 <= lr <= 10 and sex in (1, 2) and 15 <= age <= 120 and 1 <= education <= 3"
    )
    expected = []
    for key, cell in iter_cells(
        read_interviews(input_dir).query(complete_case_filter), ["country"]
    ):
        design = np.column_stack(
            [np.ones(len(cell)), cell.sex - 1, cell.age, cell.education]
        )
        coefficients = [None] * 4
        if len(cell) >= 30:
            weighted_design = design.T * cell.w.to_numpy()
            coefficients = np.linalg.solve(
                weighted_design @ design, weighted_design @ cell.lr
            )
        expected.append((*key, len(cell), *coefficients))
    assert_rows_equal(monthly.scale_regression_by_country(spark, input_dir), expected)


def test_collinear_predictors_return_null_coefficients(spark, tmp_path):
    rows = [
        {
            "interview_id": n,
            "sex": 1 + n % 2,
            "age": 20 + n,
            "education": 1 + 2 * (n % 2),
            "lr": 1 + n % 7,
        }
        for n in range(40)
    ]
    coefficients_df = monthly.scale_regression_by_country(
        spark, write_inputs(tmp_path, interviews=rows)
    )
    assert_rows_equal(coefficients_df, [(None, 40, None, None, None, None)])
