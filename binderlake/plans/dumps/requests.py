"""Resolve card requests by name, using fuzzy matching to tolerate typos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from binderlake.functions.text import fill_default
from binderlake.operators.catalog import build_name_index
from binderlake.operators.joins import lookup_join
from binderlake.operators.prices import current_prices
from binderlake.operators.spelling import fuzzy_match_names, normalize_name
from binderlake.sources.scratch import materialize
from binderlake.sources.tables import Source, open_tables


def resolve_card_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Return the best-matching card within an edit distance of two for each request, with its current price.

    Matching ignores leading and trailing spaces and ASCII case. ``candidates`` counts the catalog names at the
    minimum ``distance``. Among those, an exact match is preferred, then the name that sorts first.
    """
    tables = open_tables(spark, source)
    requests = tables["card_requests"].select(
        "request_id", col("name").alias("requested")
    )
    matches = materialize(
        match_names(requests.select("requested").distinct(), tables["catalog_files"]),
        "matches",
    )
    prices = current_prices(tables["price_files"]).select(
        col("uuid").alias("card_id"), "price_date", "price"
    )
    priced_matches = lookup_join(
        matches, prices, ["card_id"], "left", spread_by=["requested"]
    )
    resolved = lookup_join(
        requests, priced_matches, ["requested"], "left", spread_by=["request_id"]
    )
    candidate_count = fill_default("candidates", 0).alias("candidates")
    return resolved.select(
        "request_id",
        "name",
        "card_id",
        "distance",
        candidate_count,
        "price_date",
        "price",
    )


def match_names(requested_names: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fuzzy match distinct names to the catalog, returning ``requested, name, card_id, distance, candidates`` per match."""
    names = build_name_index(catalog).select(
        normalize_name("name").alias("known"), struct("name", "card_id").alias("card")
    )
    cards = materialize(names.dropna(), "card-names")
    name_groups = cards.groupBy("known").agg(
        count("*").alias("candidates"), F.min("card").alias("lowest")
    )
    normalized_requests = requested_names.withColumn(
        "wanted", normalize_name("requested")
    ).dropna()
    nearest_names = fuzzy_match_names(
        normalized_requests.select("wanted").distinct(), name_groups.select("known")
    )
    best_matches = (
        nearest_names.join(name_groups, "known")
        .groupBy("wanted")
        .agg(
            F.min("distance").alias("distance"),
            F.sum("candidates").alias("candidates"),
            F.min("lowest").alias("lowest"),
        )
    )
    return (
        normalized_requests.join(best_matches, "wanted")
        .join(cards, col("requested") == col("card.name"), "left")
        .withColumn("match", coalesce("card", "lowest"))
        .select("requested", "match.*", "distance", "candidates")
    )
