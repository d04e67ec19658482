"""Data quality checks on the raw dumps, run before or alongside a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    map_keys,
    min_by,
    nullif,
    octet_length,
    row_number,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
)

from binderlake.functions.dates import lenient_date, extract_release_date_text
from binderlake.functions.documents import (
    ANY_OBJECT_SCHEMA,
    OK,
    document_status,
    json_type_of,
    parse_typed_entries,
)
from binderlake.operators import shaping
from binderlake.operators.catalog import (
    CARD_COLUMNS,
    catalog_position,
    flatten_catalog,
    ids_per_name,
    build_name_index,
)
from binderlake.operators.joins import lookup_join
from binderlake.operators.prices import count_price_days
from binderlake.operators.profiling import blank_pattern, profile_patterns
from binderlake.operators.selection import union_tagged
from binderlake.sources.scratch import materialize
from binderlake.sources.store import publish_table
from binderlake.sources.tables import Source, open_tables, read_table

# Downstream analyses depend on these fields, so they should be consistent across reprints.
COMPARED_FIELDS = (
    "text",
    "power",
    "toughness",
    "mana_cost",
    "converted_mana_cost",
    "types",
    "color_id",
)


def audit_dump_files(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Report each dump file's status and size, and the earlier file it duplicates, if any.

    Unreadable files are written to ``quarantined_files`` with their body, or their ``path`` if they are too large
    for one row. Duplicates are detected by SHA-256 digest to avoid shuffling file bodies.
    """
    tables = open_tables(spark, source)
    dumps = {
        "catalog": _describe_files(tables["catalog_files"]),
        "prices": _describe_files(tables["price_files"]),
    }
    files = materialize(union_tagged(dumps, "dump"), "dump-files")
    unreadable = files.filter(col("status") != OK).select(
        "dump", "file_id", "status", "body", "path"
    )
    publish_table(unreadable, "quarantined_files", target)

    originals = files.groupBy("dump", "digest").agg(F.min("file_id").alias("original"))
    with_original = lookup_join(
        files.drop("body"), originals, ["dump", "digest"], "left", spread_by=["file_id"]
    )
    return with_original.select(
        "dump",
        "file_id",
        "status",
        "bytes",
        "entries",
        nullif("original", "file_id").alias("copy_of"),
    )


def audit_release_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize release dates by JSON type and parse outcome."""
    printings = flatten_catalog(
        read_table(spark, source, "catalog_files"), ["name", "print_date"]
    )
    outcome = (
        when(col("day").isNotNull(), "dated")
        .when(col("text").isNotNull(), "invalid")
        .otherwise("none")
    )
    return (
        printings.withColumn("text", extract_release_date_text("print_date"))
        .withColumn("day", lenient_date("text"))
        .groupBy(json_type_of("print_date").alias("shape"), outcome.alias("outcome"))
        .agg(
            count("*").alias("printing_rows"),
            count_distinct("name").alias("names"),
            F.min("day").alias("earliest"),
            F.max("day").alias("latest"),
        )
    )


def null_empty_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile null and empty values per card column, for all printings and for each name's first printing.

    The dump is parsed once, and each printing is reduced to its null/empty pattern before any shuffle.
    """
    printings = flatten_catalog(read_table(spark, source, "catalog_files"))
    patterns = materialize(
        printings.groupBy(
            "name", blank_pattern(printings, CARD_COLUMNS).alias("pattern")
        )
        .agg(count("*").alias("rows"), F.min(catalog_position()).alias("place"))
        .withColumn(
            "is_first",
            row_number().over(Window.partitionBy("name").orderBy("place")) == 1,
        )
        .groupBy("pattern")
        .agg(
            F.sum("rows").alias("printings"),
            count_if("is_first").alias("first_per_name"),
        ),
        "blank-patterns",
    )
    profiles = {
        stage: profile_patterns(patterns.withColumn("rows", col(stage)), CARD_COLUMNS)
        for stage in ("printings", "first_per_name")
    }
    return union_tagged(profiles, "stage")


def overlap_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the ids present in both dumps, and the matched and unmatched rows."""
    tables = open_tables(spark, source)
    return shaping.overlap_counts(
        build_name_index(tables["catalog_files"]),
        count_price_days(tables["price_files"]),
    )


def dropped_names(spark: SparkSession, source: Source) -> DataFrame:
    """List names a load drops because their first printing has no price, with a priced reprint as fallback, if any."""
    tables = open_tables(spark, source)
    ids = materialize(ids_per_name(tables["catalog_files"]), "ids-per-name")
    is_priced = col("days") > 0
    reason = (
        when(col("first.card_id").isNull(), "no_id")
        .when(col("first.days").isNull(), "no_payload")
        .when(col("first.days") == 0, "no_series")
    )
    return (
        lookup_join(
            ids,
            count_price_days(tables["price_files"]),
            ["card_id"],
            "left",
            spread_by=["name"],
        )
        .groupBy("name")
        .agg(
            min_by(struct("card_id", "days"), "place").alias("first"),
            count_if(is_priced).alias("priced_reprints"),
            min_by("card_id", when(is_priced, col("place"))).alias("fallback_id"),
        )
        .filter(reason.isNotNull())
        .select(
            "name",
            "first.card_id",
            reason.alias("reason"),
            "priced_reprints",
            "fallback_id",
        )
    )


def reprint_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find fields that differ across a name's printings and so depend on which printing deduplication keeps."""
    printings = flatten_catalog(
        read_table(spark, source, "catalog_files"), ["name", *COMPARED_FIELDS]
    )
    # JSON encoding lets mixed types share a column and distinguishes null from empty. Adding 0 normalizes -0 to 0.
    named_printings = printings.filter(col("name").isNotNull()).withColumns(
        {
            "place": catalog_position(),
            "converted_mana_cost": col("converted_mana_cost") + 0.0,
        }
    )
    json_values = [to_json(array(field)).alias(field) for field in COMPARED_FIELDS]
    return (
        named_printings.unpivot(["name", "place"], json_values, "field", "value")
        .groupBy("name", "field", "value")
        .agg(count("*").alias("rows"), F.min("place").alias("place"))
        .groupBy("name", "field")
        .agg(
            count("*").alias("distinct_values"),
            F.sum("rows").alias("printing_rows"),
            (F.sum("rows") - min_by("rows", "place")).alias("differing_rows"),
        )
        .filter(col("distinct_values") > 1)
    )


def _describe_files(documents: DataFrame) -> DataFrame:
    """Return ``file_id, status, bytes, entries`` per file, with its ``digest`` if readable or its ``body`` if not."""
    keys = array_distinct(map_keys(parse_typed_entries("body", ANY_OBJECT_SCHEMA)))
    if "split" in documents.columns:
        if "status" not in documents.schema["split"].dataType.names:
            raise ValueError(
                "Records only hold what was readable. Audit the dump that they were cut from."
            )
        unsplit_files = _describe_files(
            documents.filter(col("split").isNull()).drop("split")
        )
        chunks = documents.filter(col("split").isNotNull()).select(
            "file_id", "split.*", "body", keys.alias("keys")
        )
        return unsplit_files.unionByName(
            _describe_split_files(chunks), allowMissingColumns=True
        )
    is_readable = col("entries").isNotNull()
    return documents.withColumn("entries", array_size(keys).cast("long")).select(
        "file_id",
        document_status("body", is_readable).alias("status"),
        octet_length("body").cast("long").alias("bytes"),
        "entries",
        when(is_readable, sha2("body", 256)).alias("digest"),
        when(~is_readable, col("body")).alias("body"),
        lit(None).cast("string").alias("path"),
    )


def _describe_split_files(chunks: DataFrame) -> DataFrame:
    """Summarize chunks per file. Splitting is deterministic, so the chunk digests identify duplicate files."""
    hashed = materialize(
        chunks.withColumn("digest", sha2("body", 256)).drop("body"), "dump-pieces"
    )
    key_counts = (
        hashed.select("file_id", explode("keys")).distinct().groupBy("file_id").count()
    )
    digests = sort_array(collect_list(struct("piece", "digest")))["digest"].alias(
        "digests"
    )
    is_readable = col("status") == OK
    return (
        hashed.groupBy("file_id", "path", "status", "bytes")
        .agg(digests)
        .join(key_counts, "file_id", "left")
        .select(
            "file_id",
            "path",
            "status",
            "bytes",
            when(is_readable, coalesce("count", lit(0))).alias("entries"),
            when(is_readable, sha2(concat_ws(" ", "bytes", "digests"), 256)).alias(
                "digest"
            ),
        )
    )
