"""Classify variables into topic groups based on the words in their labels.

Each word votes for the groups it occurs in, weighted by the square of each group's share of its occurrences.
A word specific to one group therefore outweighs many words common to all groups. The model is a
human-readable table of ``word``, ``var_group`` and ``vote``, with no limit on vocabulary size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavepool.functions.labels import letter_words
from wavepool.operators.joins import Lookup

# Sentinel token added to every label. It acts as a prior for the largest groups when no other word is known.
ANY_LABEL = ""

# Votes are scaled to integers so that their sums do not depend on row order.
VOTE_SCALE = 10**12


def _explode_label_words(label: Column) -> Column:
    # Uppercasing first also normalizes spelling variants such as "ß" and "SS".
    return F.explode(
        F.array_union(letter_words(F.upper(label)), F.array(F.lit(ANY_LABEL)))
    )


def train_topic_model(examples: DataFrame) -> DataFrame:
    """Compute the word votes from training rows with ``var_label`` and ``var_group``."""
    label_counts = (
        examples.dropna(subset=["var_label", "var_group"])
        .groupBy("var_label", "var_group")
        .count()
    )
    word_counts = (
        label_counts.withColumn("word", _explode_label_words(F.col("var_label")))
        .groupBy("word", "var_group")
        .agg(F.sum("count").alias("n"))
    )
    # Add 1 to the denominator so that a word seen only once is not treated as certain.
    share = F.col("n") / (F.sum("n").over(Window.partitionBy("word")) + 1)
    return word_counts.select(
        "word", "var_group", (share * share * VOTE_SCALE).cast("bigint").alias("vote")
    )


def predict_topics(variables: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_group`` to rows with a ``var_label``. It is null only if the model is empty."""
    words = (
        variables.select("var_label")
        .distinct()
        .withColumn("word", _explode_label_words(F.col("var_label")))
    )
    grouped_votes = (
        Lookup.of(model).join_onto(words, ["word"]).groupBy("var_label", "var_group")
    )
    top_group = F.min(F.struct(-F.col("votes"), "var_group"))["var_group"].alias(
        "predicted_group"
    )
    label_predictions = (
        grouped_votes.agg(F.sum("vote").alias("votes"))
        .groupBy("var_label")
        .agg(top_group)
    )
    predictions = Lookup.of(label_predictions).join_onto(
        variables, ["var_label"], "left"
    )
    return predictions.select(*variables.columns, "predicted_group")


def topic_accuracy(predictions: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute accuracy. A prediction is correct if it matches any catalogue group for that label and wave."""
    join_keys = ["archive_id", "var_label"]
    ground_truth = (
        groups.dropna()
        .groupBy(*join_keys)
        .agg(F.collect_set("var_group").alias("groups"))
    )
    n_correct = F.count_if(F.array_contains("groups", F.col("predicted_group")))
    return predictions.join(ground_truth, join_keys).agg(
        F.count("*").alias("n_scored"),
        n_correct.alias("n_right"),
        F.try_divide(n_correct, F.count("*")).alias("accuracy"),
    )
