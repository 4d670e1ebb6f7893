"""Test models for accuracy on held-out rows and against known solutions."""

from collections import defaultdict

import numpy as np
import pytest

from tests.support import assert_rows_equal, read_input_rows, write_inputs
from wavepool.models import latent_trend
from wavepool.models.item_effects import remove_item_effects
from wavepool.plans import battery, dictionary, monthly

TRUST_OBSERVATIONS_SQL = """
    SELECT country, year, var, avg(value) FROM ({harmonize_battery_long}) SEMI JOIN countries USING (country)
    WHERE value IS NOT NULL AND year IS NOT NULL AND archive_id NOT IN ('SV5140', 'SV5620', 'SV3580')
    GROUP BY ALL
"""


def test_topic_classifier_is_accurate_on_held_out_waves(spark, sample_dir, store):
    true_topics = defaultdict(set)
    for row in read_input_rows(sample_dir, "var_groups"):
        true_topics[row["archive_id"], row["var_label"]] |= {row["var_group"]} - {None}
    variables = (row.values() for row in read_input_rows(sample_dir, "var_dictionary"))
    labels = {
        (wave, name): label for wave, name, label, _ in variables if label is not None
    }
    predictions = dictionary.predict_variable_group(
        spark, sample_dir, store.root
    ).collect()
    assert sorted(row[:2] for row in predictions) == sorted(labels)
    correct = [
        group in true_topics[wave, labels[wave, name]]
        for wave, name, is_test, group in predictions
        if is_test and true_topics[wave, labels[wave, name]]
    ]
    assert len(correct) >= 500 and np.mean(correct) >= 0.9
    assert_rows_equal(
        store.read("topic_accuracy"),
        [(len(correct), sum(correct), sum(correct) / len(correct))],
    )


def test_topic_classifier_ignores_case_and_does_not_train_on_test_waves(
    spark, tmp_path
):
    groups = [(f"W{n}", "Health", "CLINIC VISITS") for n in (1, 2, 3)]
    groups += [
        ("W1", "Media", "ŻEŁO NEWS"),
        ("W5", "Secret", "żeło news"),
        ("W1", None, "RAIN"),
    ]
    variables = [
        ("W5", "a", "Żeło News"),
        ("W5", "b", "RAIN"),
        ("W9", "c", ""),
        ("W9", "d", None),
    ]

    def predict_topics(group_rows):
        input_dir = write_inputs(
            tmp_path / str(len(group_rows)),
            var_groups=group_rows,
            var_dictionary=variables,
        )
        return dictionary.predict_variable_group(spark, input_dir).drop("archive_id")

    assert_rows_equal(
        predict_topics(groups),
        [("a", True, "Media"), ("b", True, "Health"), ("c", False, "Health")],
    )
    assert_rows_equal(
        predict_topics(groups[-2:]),
        [("a", True, None), ("b", True, None), ("c", False, None)],
    )


def test_propensity_ranks_held_out_respondents_and_is_calibrated(
    spark, sample_dir, store
):
    scored_pdf = monthly.nonresponse_propensity(
        spark, sample_dir, store.root
    ).toPandas()
    test_pdf = scored_pdf[scored_pdf.is_test]
    n_declined = test_pdf.declined.sum()
    auc = (
        test_pdf.propensity.rank()[test_pdf.declined].mean() - (n_declined + 1) / 2
    ) / (len(test_pdf) - n_declined)
    assert auc >= 0.7
    assert test_pdf.propensity.mean() == pytest.approx(
        test_pdf.declined.mean(), abs=0.03
    )
    expected_metrics = (
        len(test_pdf),
        auc,
        test_pdf.propensity.mean(),
        test_pdf.declined.mean(),
    )
    *metrics, n_passes, converged = store.read("propensity_quality").first()
    assert metrics == pytest.approx(expected_metrics, abs=1e-4)
    assert converged and n_passes > 1


def test_imputation_beats_mean_baseline_and_preserves_observed_answers(
    spark, sample_dir, store
):
    imputed_pdf = monthly.impute_scale_answers(spark, sample_dir, store.root).toPandas()
    assert imputed_pdf.completed.equals(
        imputed_pdf.observed.fillna(imputed_pdf.predicted)
    )
    test_pdf = imputed_pdf[imputed_pdf.is_test].dropna()
    rmse = np.sqrt(np.mean((test_pdf.observed - test_pdf.predicted) ** 2))
    baseline_rmse = np.sqrt(
        np.mean(
            (test_pdf.observed - imputed_pdf.observed[~imputed_pdf.is_test].mean()) ** 2
        )
    )
    assert rmse <= 0.9 * baseline_rmse
    assert_rows_equal(
        store.read("imputation_error").drop("n_passes"),
        [(len(test_pdf), rmse, baseline_rmse, True)],
    )


@pytest.mark.parametrize(
    ("job", "bounds"),
    [(monthly.nonresponse_propensity, (0, 1)), (monthly.impute_scale_answers, (1, 10))],
)
def test_scores_all_rows_without_leaking_held_out_answers(
    spark, rough_dir, tmp_path, job, bounds
):
    rows = [
        row for row in read_input_rows(rough_dir, "interviews") if row["lr"] is not None
    ]
    altered_rows = [
        row | {"lr": 12} if row["interview_id"] % 5 == 0 else row for row in rows
    ]
    original_scores, altered_scores = (
        {
            row[0]: row[3]
            for row in job(
                spark, write_inputs(tmp_path / name, interviews=input_rows)
            ).collect()
        }
        for name, input_rows in (("first", rows), ("second", altered_rows))
    )
    assert original_scores.keys() == {row["interview_id"] for row in rows}
    assert all(
        bounds[0] <= prediction <= bounds[1] for prediction in original_scores.values()
    )
    assert altered_scores == pytest.approx(original_scores, abs=1e-6)


@pytest.mark.parametrize(
    ("answers", "expected"), [({5: 3}, 5.5), ({5: 3, 6: 8, 7: 8, 8: None}, 8.0)]
)
def test_imputation_handles_empty_or_constant_training_data(
    spark, tmp_path, answers, expected
):
    rows = [
        {"interview_id": interview_id, "lr": answer}
        for interview_id, answer in answers.items()
    ]
    imputed_df = monthly.impute_scale_answers(
        spark, write_inputs(tmp_path, interviews=rows)
    )
    assert_rows_equal(imputed_df.select("predicted"), [(expected,)] * len(rows))


def test_item_effects_match_dense_solution_for_many_items(spark):
    rng = np.random.default_rng(1)
    n_groups = 300
    n_items = 5000
    is_observed = rng.random((n_groups, n_items)) < 0.01
    is_observed[np.arange(n_items) % n_groups, np.arange(n_items)] = True
    values = rng.random(is_observed.shape) * is_observed
    rows = [
        (int(group), f"item {item}", float(values[group, item]))
        for group, item in np.argwhere(is_observed)
    ]
    adjusted_df, report_df = remove_item_effects(
        spark.createDataFrame(rows, "g int, var string, value double"), ["g"]
    )
    # The reference solution eliminates the item effects from the system instead of the group levels.
    loadings = is_observed / (is_observed.sum(axis=0) + 1)
    system_matrix = np.diag(is_observed.sum(axis=1)) - loadings @ is_observed.T
    levels = np.linalg.solve(
        system_matrix, values.sum(axis=1) - loadings @ values.sum(axis=0)
    )
    assert_rows_equal(
        adjusted_df.groupBy("g").avg("adjusted"), enumerate(levels.tolist())
    )
    assert report_df.first().converged


def test_latent_trust_is_invariant_to_scale_change_in_any_year(spark):
    # Five countries share the same answers, each shifted one year later than the previous country.
    countries = [None, "", "C", "D", "E"]
    rows = [
        (
            country,
            year + shift,
            *(
                ("courts/9", 1000, 0.7)
                if 2005 <= year <= 2007
                else ("courts/1", 1000, 0.5)
            ),
        )
        for shift, country in enumerate(countries)
        for year in range(1995, 2016)
    ]
    shares_df = spark.createDataFrame(
        rows, "country string, year int, var string, n_valid long, mean double"
    )
    series = latent_trend.estimate_latent_series(shares_df).collect()
    baseline_by_year = {row.year: row for row in series if row.country is None}
    assert len(series) == len(rows) and all(row.converged for row in series)
    for row in series:
        assert row[2:] == pytest.approx(
            baseline_by_year[row.year - countries.index(row.country)][2:]
        )
    assert np.ptp([row.estimate for row in baseline_by_year.values()]) < 0.005
    assert max(row.ci_low for row in baseline_by_year.values()) < min(
        row.ci_high for row in baseline_by_year.values()
    )


def test_variance_of_level_change_grows_with_item_link_variance():
    def compute_change_variance(link_variance):
        variances = np.array(
            [[0.01, np.inf], [link_variance, link_variance], [np.inf, 0.01]]
        )
        contrast = np.array([-1, 0, 1])
        return (
            contrast
            @ latent_trend.estimate_yearly_levels(np.zeros((3, 2)), variances)[1]
            @ contrast
        )

    unlinked_variance = 2 * latent_trend.ITEM_SPREAD**2
    assert (
        compute_change_variance(0.01)
        < 0.1
        < compute_change_variance(1.0)
        < unlinked_variance
        < compute_change_variance(1e6)
    )


def test_latent_series_recovers_ground_truth_when_items_change(spark):
    rng = np.random.default_rng(3)
    years = np.arange(1990, 2020)
    item_effects = {"parties": -1.5, "press": -0.5, "courts": 0.5, "police": 1.5}
    rows, ground_truth, naive_errors = [], {}, []
    for country in "ABCDEF":
        for year, level in zip(
            years.tolist(), np.cumsum(rng.normal(0, 0.1, len(years)))
        ):
            ground_truth[country, year] = 1 / (1 + np.exp(-level))
            if year % 7 != 0:
                asked_items = list(item_effects)[(year - 1990) // 10 :][:2]
                logits = (
                    level
                    + np.array([item_effects[item] for item in asked_items])
                    + rng.normal(0, 0.05)
                )
                means = rng.binomial(400, 1 / (1 + np.exp(-logits))) / 400
                rows += [
                    (country, year, item, 400, mean)
                    for item, mean in zip(asked_items, means.tolist())
                ]
                naive_errors.append(abs(means.mean() - ground_truth[country, year]))
    shares_df = spark.createDataFrame(
        rows, "country string, year int, var string, n_valid long, mean double"
    )
    series_pdf = latent_trend.estimate_latent_series(shares_df).toPandas()
    true_values = [
        ground_truth[key] for key in zip(series_pdf.country, series_pdf.year)
    ]
    assert len(series_pdf) == len(ground_truth)
    assert (
        abs(series_pdf.estimate - true_values).mean() < 0.03 < np.mean(naive_errors) / 3
    )
    assert (
        (series_pdf.ci_low < true_values) & (true_values < series_pdf.ci_high)
    ).mean() > 0.85
    assert (
        series_pdf.se[series_pdf.n_answers == 0].mean()
        > series_pdf.se[series_pdf.n_answers > 0].mean()
    )


def test_smoother_matches_joint_posterior(monkeypatch):
    monkeypatch.setattr(latent_trend, "DRIFT_GRID", np.array([0.3]))
    monkeypatch.setattr(latent_trend, "NOISE_GRID", np.array([0.2]))
    levels = np.array([0.5, np.nan, -0.2, 0.9])
    variances = np.array([0.1, np.nan, 0.02, 0.3])
    precision = np.nan_to_num(1 / (variances + 0.2**2))
    diff_matrix = np.diff(np.eye(4), axis=0)
    covariance = np.linalg.inv(
        np.diag(precision) + diff_matrix.T @ diff_matrix / 0.3**2
    )
    mean, stddev = latent_trend.smooth_random_walk(levels, variances)
    assert mean == pytest.approx(covariance @ (precision * np.nan_to_num(levels)))
    assert stddev == pytest.approx(np.sqrt(np.diag(covariance)))


@pytest.mark.parametrize("folder", ["sample_dir", "rough_dir"])
def test_latent_trust_has_contiguous_years_and_ordered_intervals(
    request, spark, folder
):
    years_by_country = defaultdict(list)
    for row in battery.latent_trust_trend(
        spark, request.getfixturevalue(folder)
    ).collect():
        assert 0 < row.ci_low < row.trust < row.ci_high < 1
        years_by_country[row.country].append(row.year)
    assert {None, ""} < years_by_country.keys()
    assert all(
        sorted(years) == list(range(min(years), max(years) + 1))
        for years in years_by_country.values()
    )
