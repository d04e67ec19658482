"""Complexity creep analyses: keyword usage by year and a text length trend that is robust to outliers."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, year

from binderlake.functions.core import varies
from binderlake.operators.cards import text_lengths
from binderlake.operators.keywords import match_card_terms, explode_terms_with_total
from binderlake.operators.quantiles import value_counts
from binderlake.operators.regression import fit_huber_line
from binderlake.sources.literals import literal_table
from binderlake.sources.scratch import materialize
from binderlake.sources.tables import Source, open_tables

# Reference year for the intercept of the robust trend.
BASE_YEAR = 2020
# A text length is an outlier if its absolute residual from the robust trend exceeds this many characters.
OUTLIER_THRESHOLD_CHARS = 100.0


def keyword_use_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and share of cards using each keyword term per year, and the year the term first appeared."""
    yearly_total = F.max("cards").over(Window.partitionBy("year"))
    return (
        match_card_terms(open_tables(spark, source))
        .filter(col("print_date").isNotNull())
        .select(explode_terms_with_total("terms"), year("print_date").alias("year"))
        .groupBy("term", "year")
        .agg(count("*").alias("cards"))
        .withColumn("share", col("cards") / yearly_total)
        .filter(col("term").isNotNull())
        .withColumn("first_year", F.min("year").over(Window.partitionBy("term")))
    )


def robust_complexity_trend(
    spark: SparkSession, source: Source, *, threshold: float = OUTLIER_THRESHOLD_CHARS
) -> DataFrame:
    """Fit a Huber regression of text length on print year. The fit is null with fewer than two distinct years."""
    lengths = text_lengths(open_tables(spark, source))
    points = lengths.select(
        (col("year") - BASE_YEAR).alias("x"), col("txt_len").alias("y")
    )
    counts = materialize(value_counts(points, ["x"], "y"), "text-lengths")
    card_count, can_fit = counts.agg(F.sum("weight"), varies("x")).first()
    fit = asdict(fit_huber_line(counts, threshold)) if can_fit else {}
    result = literal_table(
        spark,
        [{"n": card_count or 0} | fit],
        "n bigint, slope double, level double, mean_loss double",
    )
    return result.withColumnRenamed("level", f"level_{BASE_YEAR}")
