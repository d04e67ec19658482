"""Extract sets, printings and card names from the catalog dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    get,
    posexplode,
    substring_index,
    when,
)

from binderlake.functions.dates import parse_release_date
from binderlake.functions.text import fill_default
from binderlake.operators import catalog
from binderlake.operators.graph import connected_components
from binderlake.operators.joins import lookup_join, aggregate_for_keys
from binderlake.operators.profiling import record_lines
from binderlake.sources.scratch import materialize, scratch_path
from binderlake.sources.tables import Source, open_json_dumps, read_table

# Cards of this supertype are in nearly every set, so sharing one does not imply that two sets are related.
UBIQUITOUS_SUPERTYPE = "Basic"


def read_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """List the sets in each readable catalog file, with their position in the file."""
    with open_json_dumps(spark, source, "catalog_files") as (documents,):
        sets = catalog.parse_catalog_sets(documents, ["card_id"]).select(
            "file_id",
            "set_pos",
            "set_code",
            fill_default(array_size("cards"), 0).alias("card_count"),
            get("cards", 0)["uuid"].alias("first_uuid"),
        )
        return materialize(sets, "sets")


def flatten_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per printing, with its position in the dump and its 17 raw fields."""
    return catalog.flatten_catalog(
        read_table(spark, source, "catalog_files"), dates_as_text=True
    )


def first_per_name(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate printings by name as the warehouse does, keeping the first in dump order rather than the oldest."""
    return catalog.build_name_index(read_table(spark, source, "catalog_files"))


def export_records(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the cards named in ``card_requests`` to a new folder as text, one ``column: value`` line per field.

    Returns each line with its card name and field position.
    """
    printings = catalog.flatten_catalog(read_table(spark, source, "catalog_files"))
    names = read_table(spark, source, "card_requests").select("name")
    requested_cards = aggregate_for_keys(printings, catalog.first_per_name, names)
    parsed = requested_cards.withColumn("print_date", parse_release_date("print_date"))
    records = materialize(
        parsed.select(
            "name", record_lines(parsed, catalog.CARD_COLUMNS).alias("lines")
        ),
        "records",
    )
    # Write each card as a single row so its lines stay together and in order.
    records.select(array_join("lines", "\n")).write.text(
        target or scratch_path(spark, "exported-records")
    )
    return records.select("name", posexplode("lines").alias("place", "line")).select(
        "name",
        (col("place") + 1).alias("field_pos"),
        substring_index("line", ":", 1).alias("column_name"),
        "line",
    )


def reprint_set_families(spark: SparkSession, source: Source) -> DataFrame:
    """Group sets into families: the connected components of sets linked by shared card names.

    Instead of linking every pair of sets that share a name, each set is linked to the name's minimum set code.
    This yields the same components with at most one edge per printing.
    """
    printings = catalog.flatten_catalog(
        read_table(spark, source, "catalog_files"), ["name", "super_types"]
    )
    is_ubiquitous = fill_default(
        array_contains("super_types", UBIQUITOUS_SUPERTYPE), False
    )
    linking_name = when((col("name") != "") & ~is_ubiquitous, col("name")).alias("name")
    set_cards = materialize(
        printings.select("set_code", linking_name).distinct(), "set-contents"
    )

    # Count each name only under its minimum set code so that summing over a family does not double count.
    min_set_per_name = (
        set_cards.dropna().groupBy("name").agg(F.min("set_code").alias("lowest_set"))
    )
    set_links = materialize(
        lookup_join(
            set_cards, min_set_per_name, ["name"], "left", spread_by=["set_code"]
        )
        .groupBy("set_code", "lowest_set")
        .agg(count_if(col("set_code") == col("lowest_set")).alias("names")),
        "set-ties",
    )
    edges = (
        set_links.filter(col("set_code") != col("lowest_set"))
        .select("set_code", "lowest_set")
        .toDF("a", "b")
    )
    members = materialize(
        set_links.groupBy("set_code")
        .agg(F.sum("names").alias("names"))
        .join(
            connected_components(edges).withColumnRenamed("node", "set_code"),
            "set_code",
            "left",
        )
        .withColumn("component", coalesce("component", "set_code")),
        "family-members",
    )
    families = members.groupBy("component").agg(
        F.min("set_code").alias("family"),
        count("*").alias("family_sets"),
        F.sum("names").alias("family_names"),
    )
    return lookup_join(members, families, ["component"], spread_by=["set_code"]).drop(
        "component", "names"
    )
