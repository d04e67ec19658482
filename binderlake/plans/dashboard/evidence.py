"""Statistical significance tests and sample coverage checks for the dashboard charts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, log, struct, when

from binderlake.functions.cards import has_type, parse_integer_stat
from binderlake.functions.money import from_cents
from binderlake.operators.cards import get_prices_by_era, era_prices, text_lengths
from binderlake.operators.quantiles import median_cents, ranked_prices, value_counts
from binderlake.operators.series import latest_price
from binderlake.operators.significance import (
    ModelComparison,
    PolynomialModel,
    compare_models,
)
from binderlake.plans.dashboard.charts import CREEP_YEAR, score_creatures_by_era
from binderlake.sources.scratch import materialize
from binderlake.sources.tables import Source, Tables, open_tables

# Exclusion reasons for each card-level analysis, in priority order. Only the first match is reported.
EXCLUSION_REASONS = {
    "power_creep": ("no_types", "no_mana", "not_creature", "undated", "odd_stats"),
    "complexity_creep": ("no_types", "no_mana", "undated", "no_text"),
    "price_by_characteristic": ("no_mana", "unpriced"),
    "price_by_era_and_cmc": ("no_mana", "unpriced", "undated"),
}
INCLUDED = "included"


def verify_findings(
    spark: SparkSession, source: Source, *, year: int = CREEP_YEAR
) -> DataFrame:
    """Run F-tests for power creep, complexity creep, and the effects of class and era on price.

    Each test compares models with and without the effect on the corresponding chart's data. Prices are
    heavy-tailed, so they are log-transformed, and non-positive prices are excluded.
    """
    tables = open_tables(spark, source)
    positive_prices = materialize(
        get_prices_by_era(tables).filter(col("price") > 0), "latest-prices"
    )
    class_df, era_df = (
        df.withColumn("log_price", log("price"))
        for df in (positive_prices, era_prices(positive_prices))
    )
    pooled_curve = PolynomialModel(degree=2)
    curve_per_era = PolynomialModel(("era",), degree=2)
    cost_model, class_model, era_model = (
        PolynomialModel(("cmc_bucket", *extra_keys))
        for extra_keys in ((), ("card_class",), ("print_era",))
    )
    return compare_models(
        {
            "power_creep": ModelComparison(
                score_creatures_by_era(tables, year),
                "power_points",
                pooled_curve,
                curve_per_era,
                x="cmc",
            ),
            "complexity_creep": ModelComparison(
                text_lengths(tables),
                "txt_len",
                PolynomialModel(),
                PolynomialModel(degree=1),
                x="year",
            ),
            "price_by_characteristic": ModelComparison(
                class_df, "log_price", PolynomialModel(), class_model
            ),
            "price_by_era_and_cmc": ModelComparison(
                era_df, "log_price", cost_model, era_model
            ),
        }
    )


def chart_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Return the card count and median latest price per chart, for included cards and for each exclusion reason.

    A large gap between an exclusion reason's median and that of the ``included`` cards indicates selection bias.
    """

    def build_outcome(analysis: str) -> Column:
        reasons = (when(col(reason), reason) for reason in EXCLUSION_REASONS[analysis])
        return struct(
            lit(analysis).alias("analysis"),
            coalesce(*reasons, lit(INCLUDED)).alias("outcome"),
        )

    keys = ["analysis", "outcome"]
    outcomes = _with_exclusion_flags(open_tables(spark, source)).select(
        inline(array(*map(build_outcome, EXCLUSION_REASONS))), "price"
    )
    return (
        ranked_prices(value_counts(outcomes, keys, "price"), keys, few_groups=True)
        .groupBy(*keys)
        .agg(
            F.sum("weight").alias("cards"),
            F.sum(when(col("price").isNull(), 0).otherwise(col("weight"))).alias(
                "priced_cards"
            ),
            from_cents(median_cents(), "decimal(9,3)").alias("median_price"),
        )
    )


def _with_exclusion_flags(tables: Tables) -> DataFrame:
    """Return every card with its latest ``price`` and a flag per exclusion reason, without shuffling rules text."""
    cards = tables["card"].select(
        "card_id",
        col("print_date").isNull().alias("undated"),
        col("text").isNull().alias("no_text"),
        (
            parse_integer_stat("power").isNull()
            | parse_integer_stat("toughness").isNull()
        ).alias("odd_stats"),
    )
    types = tables["card_types"].select(
        "card_id", has_type("types", "creature").eqNullSafe(True).alias("is_creature")
    )
    mana = tables["card_mana"].select("card_id", lit(True).alias("has_mana"))
    for lookup_df in (types, mana, latest_price(tables["card_price"])):
        cards = cards.join(lookup_df, "card_id", "left")
    null_checks = {
        "no_types": "is_creature",
        "no_mana": "has_mana",
        "unpriced": "price",
    }
    flags = {reason: col(column).isNull() for reason, column in null_checks.items()}
    return cards.withColumns(flags | {"not_creature": ~col("is_creature")})
