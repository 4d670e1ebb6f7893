"""Jobs that model who gives no left-right placement, and what they would have said."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavepool.functions.codes import null_if_out_of_range
from wavepool.keys import MONTHLY_CELL_KEY
from wavepool.models.prediction import (
    predict_number,
    predict_probability,
    compute_prediction_error,
    evaluate_probabilities,
)
from wavepool.plans.inputs import read_interviews
from wavepool.plans.monthly.questionnaire import (
    AGE_RANGE,
    PLACEMENT_RANGE,
    TRUST_COLUMNS,
    placement,
)
from wavepool.sources.store import Store

CODED_PREDICTORS = (
    *MONTHLY_CELL_KEY,
    "survey_mode",
    "sex",
    "education",
    *TRUST_COLUMNS,
)
# Age is binned at several widths: wide bands capture the overall trend, narrow ones local variation.
AGE_BANDS = {"age_by_5": 5, "age_by_10": 10, "age_by_25": 25}
PREDICTORS = (*CODED_PREDICTORS, *AGE_BANDS)

# One in every N interviews is held out from training for evaluation. All interviews are scored.
HOLDOUT_MODULUS = 5


def nonresponse_propensity(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each respondent's left-right non-response probability, for bias-correcting weights.

    Writes holdout evaluation metrics to ``propensity_quality``.
    """
    eligible_df = _read_interviews_with_predictors(spark, input_dir).dropna(subset="lr")
    model_input = eligible_df.withColumn("outcome", placement().isNull().cast("double"))
    scored_df = predict_probability(model_input, PREDICTORS)
    declined = F.col("outcome") == 1
    propensity = F.col("prediction")
    return Store(spark, output_dir).write_all(
        nonresponse_propensity=scored_df.select(
            "interview_id",
            "is_test",
            declined.alias("declined"),
            propensity.alias("propensity"),
        ),
        propensity_quality=evaluate_probabilities(scored_df),
    )["nonresponse_propensity"]


def impute_scale_answers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fill in missing left-right placements from background and trust, keeping the given ones.

    ``imputation_error`` stores how well the model does on the held-out interviews.
    """
    model_input = _read_interviews_with_predictors(spark, input_dir).withColumn(
        "outcome", placement()
    )
    scored_df = predict_number(model_input, PREDICTORS, PLACEMENT_RANGE)
    observed = F.col("outcome").alias("observed")
    predicted = F.col("prediction").alias("predicted")
    completed = F.coalesce("outcome", "prediction").alias("completed")
    return Store(spark, output_dir).write_all(
        imputed_placements=scored_df.select(
            "interview_id", "is_test", observed, predicted, completed
        ),
        imputation_error=compute_prediction_error(scored_df),
    )["imputed_placements"]


def _read_interviews_with_predictors(spark: SparkSession, input_dir: str) -> DataFrame:
    age = null_if_out_of_range(F.col("age"), *AGE_RANGE)
    age_bands = {name: F.floor(age / width) for name, width in AGE_BANDS.items()}
    interviews = read_interviews(spark, input_dir, *CODED_PREDICTORS, "age", "lr")
    return interviews.withColumns(
        age_bands | {"is_test": F.col("interview_id") % HOLDOUT_MODULUS == 0}
    )
