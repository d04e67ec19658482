"""Models that predict card attributes from other attributes of the same card.

Every model excludes the held-out cards from training, so they provide a reliable estimate of its error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from binderlake.functions.cards import (
    COLOR_LETTERS,
    count_color_pips,
    is_held_out,
    print_era,
)
from binderlake.functions.text import fill_default
from binderlake.operators.cards import filter_integer_stat_creatures
from binderlake.operators.classification import naive_bayes
from binderlake.operators.keywords import match_card_terms, get_keyword_terms
from binderlake.operators.regression import fit_least_squares
from binderlake.sources.scratch import materialize
from binderlake.sources.tables import Source, open_tables, override_tables

_STAT_COLUMNS = ("power", "toughness")


def predict_stats_from_pips(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each creature's power and toughness from the color symbols in its mana cost."""
    creatures_df = filter_integer_stat_creatures(open_tables(spark, source))
    examples_df = creatures_df.select(
        "card_id",
        count_color_pips("mana_cost").alias("pips"),
        is_held_out("card_id"),
        *_STAT_COLUMNS,
    )
    return _with_predicted_stats(
        examples_df, [col("pips")[i] for i in range(len(COLOR_LETTERS))]
    )


def predict_stats_from_text(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each creature's power and toughness from its text length and keyword points."""
    tables = open_tables(spark, source)
    card_features_df = match_card_terms(tables).withColumn(
        "txt_len", fill_default(length("text"), 0)
    )
    features = [col("txt_len"), col("keyword_points")]
    creatures_df = filter_integer_stat_creatures(
        override_tables(tables, card=card_features_df)
    )
    return _with_predicted_stats(
        creatures_df.select(
            "card_id", *features, is_held_out("card_id"), *_STAT_COLUMNS
        ),
        features,
    )


def impute_print_era(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each card's print era from its keywords so that era analyses can include undated cards."""
    tables = open_tables(spark, source)
    has_print_date = col("print_date").isNotNull()
    examples_df = match_card_terms(tables).select(
        "card_id",
        print_era("print_date").alias("print_era"),
        (has_print_date & is_held_out("card_id")).alias("held_out"),
        "terms",
    )
    training_label = when(~col("held_out"), col("print_era"))
    predictions_df = naive_bayes(
        materialize(examples_df, "examples"),
        training_label,
        get_keyword_terms(tables).count(),
    )
    return predictions_df.withColumnRenamed("prediction", "predicted_era")


def _with_predicted_stats(examples_df: DataFrame, features: list[Column]) -> DataFrame:
    examples_df = materialize(examples_df, "examples")
    predictions = fit_least_squares(
        examples_df.filter(~col("held_out")), features, _STAT_COLUMNS
    )
    return examples_df.withColumns(
        {
            f"predicted_{stat}": prediction
            for stat, prediction in zip(_STAT_COLUMNS, predictions)
        }
    )
