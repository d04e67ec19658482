"""Power creep analyses: yearly trends and card-to-card comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, year

from binderlake.operators.cards import dated_creatures, score_creatures
from binderlake.operators.dominance import outclassed_by, find_dominance_chains
from binderlake.operators.quantiles import value_counts
from binderlake.sources.tables import Source, open_tables


def power_creep_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate creature scores by mana cost and year, and compare them with all prior years at that cost."""
    scored = score_creatures(open_tables(spark, source)).withColumn(
        "year", year("print_date")
    )
    points = col("power_points")
    weight = col("weight")
    prior_years = (
        Window.partitionBy("cmc")
        .orderBy("year")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    prior_stats = {
        "earlier_mean": F.sum(points * weight).over(prior_years)
        / F.sum(weight).over(prior_years),
        "record": F.max(points).over(prior_years),
    }
    return (
        value_counts(scored, ["cmc", "year"], "power_points")
        .withColumns(prior_stats)
        .groupBy("cmc", "year")
        .agg(
            F.sum(weight).alias("creatures"),
            (F.sum(points * weight) / F.sum(weight)).alias("mean_points"),
            F.max(points).alias("max_points"),
            F.max("earlier_mean").alias("earlier_mean"),
            F.sum(when(points > col("record"), weight).otherwise(0)).alias(
                "record_breakers"
            ),
        )
    )


def outclassed_creatures(spark: SparkSession, source: Source) -> DataFrame:
    """For each creature, count the later ones of the same cost and colors that dominate it, and find the earliest."""
    return outclassed_by(dated_creatures(open_tables(spark, source)))


def power_creep_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Return each creature's position in the longest dominance chain of creatures with the same cost and colors."""
    return find_dominance_chains(dated_creatures(open_tables(spark, source)))
