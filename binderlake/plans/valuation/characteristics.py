"""Latest warehouse prices, aggregated by card characteristics."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_remove,
    broadcast,
    col,
    count,
    explode,
    max_by,
    row_number,
    split,
    struct,
    transform,
    trim,
    try_divide,
    when,
    xxhash64,
)

from binderlake.functions.money import cents, from_cents
from binderlake.operators.keywords import (
    match_card_terms,
    explode_terms_with_total,
    get_keyword_terms,
)
from binderlake.operators.quantiles import (
    median_cents,
    rank_correlation,
    ranked_prices,
    value_counts,
)
from binderlake.operators.selection import top_k_per_group
from binderlake.operators.series import latest_price
from binderlake.plans.dashboard.charts import (
    price_by_characteristic,
    price_by_era_and_cmc,
)
from binderlake.schemas import STAGED_PRICE
from binderlake.sources.scratch import materialize
from binderlake.sources.tables import Source, open_tables

# Maximum number of cards plotted per box in the price chart.
POINTS_PER_BOX = 50
# Minimum sample size for reporting a correlation.
MIN_CORRELATED_CARDS = 3


def price_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate latest prices over a cube of colors, cost bucket and class. A null dimension means "all"."""
    keys = ["colors", "cmc_bucket", "card_class"]
    base_counts = value_counts(price_by_characteristic(spark, source), keys, "price")
    grouping_sets = [
        [*subset, "price"]
        for size in range(len(keys) + 1)
        for subset in combinations(keys, size)
    ]
    counts = base_counts.groupingSets(grouping_sets, *keys, "price").agg(
        F.sum("weight").alias("weight")
    )
    total_cents = F.sum(cents("price") * col("weight"))
    return (
        ranked_prices(counts, keys)
        .groupBy(*keys)
        .agg(
            F.sum("weight").alias("cards"),
            from_cents(total_cents, STAGED_PRICE).alias("total_price"),
            (total_cents / (F.sum("weight") * 100)).alias("mean_price"),
            (median_cents() / 100).alias("median_price"),
        )
    )


def price_by_subtype(spark: SparkSession, source: Source) -> DataFrame:
    """Rank subtypes by the median of their cards' latest prices, and report each one's most expensive card."""
    tables = open_tables(spark, source)
    subtype_names = array_remove(
        array_distinct(transform(split("sub_types", ","), lambda x: trim(x))), ""
    )
    priced_cards = latest_price(tables["card_price"]).join(
        tables["card_types"], "card_id"
    )
    counts = value_counts(
        priced_cards.withColumn("sub_type", explode(subtype_names)),
        ["sub_type"],
        "price",
        F.min("card_id").alias("card_id"),
    )
    summary = (
        ranked_prices(materialize(counts, "subtype-prices"), ["sub_type"])
        .groupBy("sub_type")
        .agg(
            F.sum("weight").alias("cards"),
            from_cents(median_cents(), "decimal(9,3)").alias("median_price"),
            F.max("price").alias("max_price"),
            max_by("card_id", "price").alias("top_card_id"),
        )
    )
    subtypes = materialize(summary, "subtypes")
    median_counts = value_counts(subtypes, [], "median_price")
    count_above = col("group_size") - col("below") - col("weight")
    ranks = ranked_prices(median_counts, [], "median_price").select(
        "median_price", (count_above + 1).cast("int").alias("price_rank")
    )
    return subtypes.join(ranks, "median_price").select(*subtypes.columns, "price_rank")


def keyword_price_premium(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the latest prices of cards with and without each keyword term."""
    tables = open_tables(spark, source)
    priced_cards = latest_price(tables["card_price"]).join(
        match_card_terms(tables), "card_id"
    )
    term_prices = priced_cards.select("price", explode_terms_with_total("terms"))
    counts = ranked_prices(value_counts(term_prices, ["term"], "price"), ["term"])
    summary = counts.groupBy("term").agg(
        F.sum("weight").alias("cards"),
        F.sum(cents("price") * col("weight")).alias("total"),
        (median_cents() / 100).alias("median_price"),
    )
    term_stats = materialize(summary, "term-prices")
    overall = (
        term_stats.filter(col("term").isNull())
        .select(struct("cards", "total"))
        .scalar()
    )
    card_count = col("cards")
    total_cents = col("total")
    means = {
        "mean_price": try_divide(total_cents, card_count * 100),
        "other_mean_price": try_divide(
            overall["total"] - total_cents, (overall["cards"] - card_count) * 100
        ),
    }
    return (
        get_keyword_terms(tables)
        .join(term_stats, "term", "left")
        .fillna({"cards": 0, "total": 0})
        .withColumns(means)
        .select(
            "term", "cards", "median_price", *means, try_divide(*means).alias("premium")
        )
    )


def print_date_price_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the Spearman correlation between print date and latest price for each mana cost."""
    counts = value_counts(
        price_by_era_and_cmc(spark, source), ["cmc", "print_date"], "price"
    )
    correlations = rank_correlation(
        materialize(counts, "dated-prices"), ["cmc"], "print_date", "price"
    )
    reported_correlation = when(
        col("n") >= MIN_CORRELATED_CARDS, col("rank_correlation")
    )
    return correlations.select(
        "cmc", col("n").alias("cards"), reported_correlation.alias("rank_correlation")
    )


def sample_chart_points(
    spark: SparkSession, source: Source, *, points: int = POINTS_PER_BOX
) -> DataFrame:
    """Downsample each box of the price chart to its lowest- and highest-priced cards plus a random sample.

    Sampling orders by a hash of the card id, so the result is deterministic.
    """
    keys = ["cmc_bucket", "card_class"]
    cards = materialize(
        price_by_characteristic(spark, source).select(*keys, "card_id", "price"),
        "chart-points",
    )
    sort_key = struct("price", "card_id")
    box_stats = cards.groupBy(*keys).agg(
        count("*").alias("group_size"),
        array(F.min(sort_key), F.max(sort_key)).alias("ends"),
    )
    # Small enough to broadcast: one row per cost bucket and class, eight in total.
    flagged = cards.join(broadcast(box_stats), keys).withColumn(
        "is_inner", ~array_contains("ends", sort_key)
    )
    sampled = top_k_per_group(
        flagged, keys, ["is_inner", xxhash64("card_id"), "card_id"], points
    )
    position = row_number().over(Window.partitionBy(*keys).orderBy("price", "card_id"))
    return sampled.select(
        *keys, position.alias("position"), "group_size", "card_id", "price"
    )
