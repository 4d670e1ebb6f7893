"""Jobs that link an external catalogue of topic groups to the archive's variables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavepool.models.topics import predict_topics, topic_accuracy, train_topic_model
from wavepool.operators.catalog import compare_group_catalog, labelled_variables
from wavepool.operators.nearest_labels import find_nearest_variables
from wavepool.operators.waves import attach_wave_metadata
from wavepool.plans.inputs import read_wave_metadata
from wavepool.sources.store import Store
from wavepool.sources.tables import read_table

# Waves whose archive id ends in one of these are held out from training.
TEST_WAVE_SUFFIXES = ("0", "5")


def variable_group_catalog(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the group catalogue with the dictionary, flagging unmatched labels and labels in multiple groups."""
    comparison_df = compare_group_catalog(
        read_table(spark, input_dir, "var_groups"),
        read_table(spark, input_dir, "var_dictionary"),
    )
    catalog_df = attach_wave_metadata(
        comparison_df, read_wave_metadata(spark, input_dir, "wave", "timeframe")
    )
    return Store(spark, output_dir).write("variable_group_catalog", catalog_df)


def match_group_labels(
    spark: SparkSession, input_dir: str, max_distance: int = 6
) -> DataFrame:
    """Fuzzy-match each catalogue label that has no exact match to the most similar variable in its wave."""
    label_key = ("archive_id", "var_label")
    dictionary = read_table(spark, input_dir, "var_dictionary")
    catalog_labels = (
        read_table(spark, input_dir, "var_groups").select(*label_key).dropna()
    )
    # Aggregating the union deduplicates both sides before the shuffle; an anti-join would not.
    all_labels = catalog_labels.withColumn("listed", F.lit(False)).union(
        dictionary.select(*label_key, F.lit(True))
    )
    unmatched_labels = (
        all_labels.groupBy(*label_key)
        .agg(F.bool_or("listed").alias("listed"))
        .filter("not listed")
    )
    query_labels = unmatched_labels.withColumnRenamed("var_label", "label")
    return find_nearest_variables(
        query_labels, dictionary, max_distance
    ).withColumnRenamed("label", "group_label")


def predict_variable_group(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a topic classifier on the catalogue and predict a group for every labelled variable.

    Writes the ``topic_model``, which ``predict_topics`` can use to score later waves, and its
    ``topic_accuracy`` on the held-out waves.
    """
    store = Store(spark, output_dir)
    is_test = F.right(F.col("archive_id"), F.lit(1)).isin(*TEST_WAVE_SUFFIXES)
    groups = read_table(spark, input_dir, "var_groups")
    model = store.write(
        "topic_model", train_topic_model(groups.filter(~is_test).distinct())
    )
    variables = labelled_variables(read_table(spark, input_dir, "var_dictionary"))
    predictions = store.write(
        "variable_topics",
        predict_topics(variables.withColumn("is_test", is_test), model),
    )
    store.write(
        "topic_accuracy",
        topic_accuracy(predictions.filter("is_test"), groups.filter(is_test)),
    )
    return predictions.drop("var_label")
