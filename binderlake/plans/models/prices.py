"""Regression and clustering models for card prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    concat,
    count,
    lit,
    log,
    log1p,
    max_by,
    min_by,
    stddev_samp,
    struct,
    transform,
    when,
)

from binderlake.functions.cards import (
    COLOR_LETTERS,
    card_class,
    cmc_bucket,
    cmc_bucket_labels,
    is_held_out,
)
from binderlake.functions.text import occurrences
from binderlake.operators.cards import get_prices_by_characteristic
from binderlake.operators.clustering import with_clusters
from binderlake.operators.keywords import match_card_terms, get_keyword_terms
from binderlake.operators.regression import (
    INTERCEPT,
    fit_indicator_ridge,
    fit_least_squares,
)
from binderlake.operators.series import latest_price, price_per_day
from binderlake.sources.literals import literal_table
from binderlake.sources.scratch import materialize
from binderlake.sources.tables import Source, open_tables, read_table, override_tables

BEHAVIOR_CLUSTERS = 6
# Minimum number of days with a positive price for a card to be clustered.
MIN_BEHAVIOR_DAYS = 3


def predict_price_from_reprints(spark: SparkSession, source: Source) -> DataFrame:
    """Predict the logarithm of each card's latest price from its number of reprints.

    Held-out cards are excluded from training, so they can be used to measure out-of-sample error.
    """
    candidates = latest_price(
        read_table(spark, source, "card_price"), ["card_id", "printings"]
    )
    latest_prices = candidates.groupBy("card_id").agg(
        F.max(struct("price_date", "price", "printings")).alias("row")
    )
    labeled = latest_prices.filter(col("row.price") > 0).select(
        "card_id",
        occurrences("row.printings", ",").alias("reprints"),
        is_held_out("card_id"),
        log("row.price").alias("log_price"),
    )
    examples = materialize(labeled, "examples")
    (prediction,) = fit_least_squares(
        examples.filter(~col("held_out")), [log1p("reprints")], ["log_price"]
    )
    return examples.withColumn("predicted_log_price", prediction)


def price_drivers(
    spark: SparkSession, source: Source, *, penalty: float = 1.0
) -> DataFrame:
    """Estimate the marginal effect of each class, cost bucket, color and keyword on log price.

    The lowest cost bucket is the baseline. A ridge penalty limits overfitting to rare keywords.
    """
    tables = open_tables(spark, source)
    indicators = {
        INTERCEPT: lit(True),
        "creature": card_class("types") == "Creature",
        **{
            f"cmc:{bucket}": cmc_bucket("cmc") == bucket
            for bucket in cmc_bucket_labels()[1:]
        },
        **{
            f"color:{letter}": col("colors").contains(letter)
            for letter in COLOR_LETTERS
        },
    }
    features = concat(
        array_compact(
            array(*(when(condition, name) for name, condition in indicators.items()))
        ),
        transform("terms", lambda term: concat(lit("term:"), term)),
    )
    latest_prices = latest_price(tables["card_price"]).filter(col("price") > 0)
    priced_cards = get_prices_by_characteristic(
        latest_prices, override_tables(tables, card=match_card_terms(tables))
    )
    coefficients = fit_indicator_ridge(
        priced_cards.select(features.alias("features"), log("price").alias("target")),
        penalty,
    )
    feature_names = literal_table(
        spark, [{"feature": name} for name in indicators], "feature string"
    ).union(get_keyword_terms(tables).select(concat(lit("term:"), "term")))
    return feature_names.join(coefficients, "feature", "left").fillna(0)


def cluster_price_behavior(
    spark: SparkSession, source: Source, *, k: int = BEHAVIOR_CLUSTERS
) -> DataFrame:
    """Assign cards to ``k`` clusters by the mean, standard deviation and net change of their log prices."""
    log_price = log("price")
    features = {
        "level": avg(log_price),
        "spread": stddev_samp(log_price),
        "drift": max_by(log_price, "date") - min_by(log_price, "date"),
    }
    card_features = (
        price_per_day(read_table(spark, source, "card_price").filter(col("price") > 0))
        .groupBy("card_id")
        .agg(
            count("*").alias("days"),
            *(expr.alias(name) for name, expr in features.items()),
        )
        .filter(col("days") >= MIN_BEHAVIOR_DAYS)
        .drop("days")
    )
    return with_clusters(materialize(card_features, "behavior"), list(features), k)
