"""Transform the catalog and price dumps into warehouse rows, and separate valid rows from invalid ones."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    concat,
    count,
    exists,
    explode,
    lit,
    map_values,
    size,
    sort_array,
    when,
)

from binderlake.functions.dates import lenient_date
from binderlake.functions.money import round_cents, to_money
from binderlake.operators import constraints, shaping
from binderlake.operators.catalog import (
    CARD_COLUMNS,
    CATALOG_ORDER,
    first_per_name,
    flatten_catalog,
)
from binderlake.operators.joins import lookup_join
from binderlake.operators.prices import (
    STORES,
    get_current_series,
    with_daily_means,
    daily_prices,
    count_price_days,
    quote_dates,
)
from binderlake.operators.selection import with_pushdown_barrier
from binderlake.schemas import CARD_TABLES, DUMP_TABLES, columns_of
from binderlake.sources.scratch import Materializer, materialize
from binderlake.sources.store import open_target, publish_table
from binderlake.sources.tables import Source, open_json_dumps

logger = logging.getLogger(__name__)

# Name of a load's materialized price series, one for each ID present in both dumps.
SERIES = "card_series"

# Added to a price row's broken rules when its card is rejected.
CARD_REJECTED = "card_rejected"


@dataclass(frozen=True)
class StagedLoad:
    """A load's priced cards and their price series, before rejected rows are filtered out.

    ``series`` has one row per ID with a map of daily ``means``, which is only exploded into daily rows on output.
    Both DataFrames carry the flags ``is_shared`` (multiple cards use the ID) and ``is_rejected``.
    """

    cards: DataFrame
    series: DataFrame

    def unvalidated(self) -> dict[str, DataFrame]:
        """Return the four warehouse tables, including invalid rows."""
        return _split_card_tables(self.cards) | {
            "card_price": _build_price_rows(self.series).drop("is_rejected")
        }

    def accepted_cards(self) -> DataFrame:
        """Return the valid cards with the columns of all three card tables."""
        return self.cards.filter(~col("is_rejected")).select(*shaping.WIDE_COLUMNS)

    def accepted(self) -> dict[str, DataFrame]:
        """Return the four tables as stored. An invalid card is dropped from all; an invalid price drops only its row."""
        prices = (
            _build_price_rows(self.series)
            .filter(~_is_rejected_price())
            .withColumn("price", to_money("price"))
        )
        return _split_card_tables(self.accepted_cards()) | {
            "card_price": prices.select(columns_of("card_price"))
        }

    def rejected(self) -> dict[str, DataFrame]:
        """Return the quarantine tables: every rejected row with a sorted list of its own rule violations."""
        card_rules = constraints.broken_card_rules(col("is_shared")).alias(
            "broken_rules"
        )
        parent_rule = array_compact(array(when(col("is_rejected"), CARD_REJECTED)))
        price_rules = sort_array(
            concat(constraints.broken_row_rules("card_price"), parent_rule)
        ).alias("broken_rules")
        candidates = _build_price_rows(
            self.series.filter(col("is_rejected") | col("has_outsized_mean"))
        )
        return {
            "rejected_cards": self.cards.filter("is_rejected").select(
                *shaping.WIDE_COLUMNS, card_rules
            ),
            "rejected_prices": candidates.filter(_is_rejected_price()).select(
                *columns_of("card_price"), price_rules
            ),
        }


def stage_load(
    catalog: DataFrame, prices: DataFrame, materializer: Materializer = materialize
) -> StagedLoad:
    """Stage a load, parsing each dump once. ``materializer`` persists a named intermediate result and returns it.

    Cards are validated while each series is still a single row. Price rows therefore inherit their card's
    rejection flag, and the largest table is neither shuffled nor written more than once.
    """
    cards = materializer(
        _parse_first_printings(catalog, [*shaping.WIDE_COLUMNS, "printings"]),
        "named_cards",
    )
    is_shared = count("*") > 1
    is_rejected = (is_shared | bool_or(constraints.breaks_a_card_rule())).alias(
        "is_rejected"
    )
    series = shaping.attach_printings(
        get_current_series(prices), cards, is_shared.alias("is_shared"), is_rejected
    )
    # Individual days can only be quarantined from a series that has a mean near or beyond the price limit.
    has_outsized_mean = exists(
        map_values("means"), lambda mean: F.abs(mean) > constraints.PRICE_LIMIT - 1
    )
    series = materializer(
        with_daily_means(series).withColumn("has_outsized_mean", has_outsized_mean),
        SERIES,
    )
    validation_flags = series.select("card_id", "is_shared", "is_rejected")
    priced_cards = lookup_join(
        cards.select(*shaping.WIDE_COLUMNS),
        validation_flags,
        ["card_id"],
        spread_by=["name"],
    )
    return StagedLoad(materializer(priced_cards, "priced_cards"), series)


def card_table(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Stage ``card``: each name's first printing, if it is priced, with a cleaned print date."""
    return _stage_card_table(spark, source, "card", target)


def card_types_table(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Stage ``card_types``: the type lists of the cards in :func:`card_table`, as strings."""
    return _stage_card_table(spark, source, "card_types", target)


def card_mana_table(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Stage ``card_mana``: colors, cost symbols and integer mana values of the cards in :func:`card_table`."""
    return _stage_card_table(spark, source, "card_mana", target)


def card_price_table(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Stage ``card_price``: one mean price per retained card and valid date, with the card's set codes."""
    with open_json_dumps(spark, source, *DUMP_TABLES) as (catalog, prices):
        series = shaping.attach_printings(
            get_current_series(prices),
            _parse_first_printings(catalog, ["card_id", "printings"]),
        )
        price_rows = shaping.filter_complete_prices(shaping.dated_prices(series))
        return publish_table(
            price_rows.select(columns_of("card_price")), "staged_card_price", target
        )


def check_constraints(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """Count the rows in a load that violate each warehouse constraint. With ``strict``, raise on any violation."""
    with open_json_dumps(spark, source, *DUMP_TABLES) as dumps:
        tables = stage_load(*dumps).unvalidated()
    if strict:
        constraints.require_valid(tables)
    return constraints.check_constraints(tables)


def rejected_rows(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Quarantine the cards and prices that a refresh would reject, and return them with their rule violations.

    The target's ``rejected_cards`` and ``rejected_prices`` tables store all values, regardless of length or magnitude.
    """
    store = open_target(spark, target, "quarantine")
    with open_json_dumps(spark, source, *DUMP_TABLES) as dumps:
        store.publish(store.write_all(stage_load(*dumps).rejected()))
    cards = store["rejected_cards"].withColumn("kind", lit("card"))
    rejected = cards.unionByName(
        store["rejected_prices"].withColumn("kind", lit("price")),
        allowMissingColumns=True,
    )
    return rejected.select(
        "kind", "card_id", "name", "date", "price", col("broken_rules").alias("rules")
    )


def card_price_history(spark: SparkSession, source: Source) -> DataFrame:
    """Join each retained card to its daily store quotes. The result is unvalidated and intended for exploration."""
    with open_json_dumps(spark, source, *DUMP_TABLES) as (catalog, prices):
        cards = materialize(
            shaping.clean_history_cards(first_per_name(flatten_catalog(catalog))),
            "named_cards",
        )
        series = get_current_series(prices).withColumns(
            {"card_id": col("uuid"), "days": size(quote_dates())}
        )
        matched = materialize(
            lookup_join(cards, series, ["card_id"], spread_by=["name"]), "card_series"
        )
    overlap = shaping.overlap_counts(
        matched, matched.select("card_id", "days").distinct()
    ).first()
    logger.info(
        "%d shared ids leave %d cards and %d daily prices",
        overlap.shared_ids,
        overlap.card_rows,
        overlap.price_rows,
    )
    return daily_prices(matched).select(
        *CARD_COLUMNS, "uuid", "date", "is_foil_price", *STORES, "price"
    )


def _parse_first_printings(catalog: DataFrame, columns: list[str]) -> DataFrame:
    """Return each name's first printing with its catalog position, parsing only the given warehouse columns."""
    source_columns = dict.fromkeys(["name", *map(shaping.printing_column, columns)])
    first_printings = first_per_name(flatten_catalog(catalog, list(source_columns)))
    return first_printings.select(*CATALOG_ORDER, *map(shaping.stored_value, columns))


def _stage_card_table(
    spark: SparkSession, source: Source, table: str, target: str | None
) -> DataFrame:
    with open_json_dumps(spark, source, *DUMP_TABLES) as (catalog, prices):
        cards = materialize(
            _parse_first_printings(
                catalog, list(dict.fromkeys(["name", *columns_of(table)]))
            ),
            "named_cards",
        )
        priced_cards = shaping.filter_priced_cards(
            cards, count_price_days(prices)
        ).select(columns_of(table))
        return publish_table(priced_cards, f"staged_{table}", target)


def _split_card_tables(cards: DataFrame) -> dict[str, DataFrame]:
    return {table: cards.select(columns_of(table)) for table in CARD_TABLES}


def _build_price_rows(series: DataFrame) -> DataFrame:
    exploded = series.select(
        "card_id", "printings", "is_rejected", explode("means").alias("date", "price")
    )
    prices = with_pushdown_barrier(
        with_pushdown_barrier(exploded, "price", round_cents("price")),
        "date",
        lenient_date("date"),
    )
    return shaping.filter_complete_prices(prices).select(
        *columns_of("card_price"), "is_rejected"
    )


def _is_rejected_price() -> Column:
    return col("is_rejected") | constraints.breaks_a_row_rule("card_price")
