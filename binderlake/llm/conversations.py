"""Detect defects in conversations and find the minimum-cost edits that make them well-formed (see ``turn_grammar``).

A normal-sized conversation is aggregated into one row with a single shuffle. An oversized one is sorted across
partitions and split into sections, which are parsed in parallel. Only compact section summaries are then grouped
together, to select the repair for each section that minimizes the cost for the whole conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    floor,
    get,
    greatest,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substring,
    transform,
    try_add,
    upper,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from binderlake.llm.frames import to_valid_utf8
from binderlake.llm.turn_grammar import (
    VALID_TRANSITIONS,
    OTHER_ROLE,
    UNUSABLE,
    EditCosts,
    RepairParser,
    get_min_cost_repair,
)
from binderlake.operators.joins import lookup_join
from binderlake.sources.scratch import materialize

SECTION_BYTES = 4 << 20
# Fixed overhead added to each turn's estimated size, which also caps the number of turns per section.
_TURN_OVERHEAD_BYTES = 1 << 10

DEFECT_COLUMNS = ("blank", "duplicate", "truncated")
TOTAL_COLUMNS = ("gaps", *DEFECT_COLUMNS, "illegal", "cost")

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SENTENCE_ENDS = (".", "!", "?")

_NEIGHBOR_SCHEMA = "struct<turn: bigint, initial: string>"
_SECTION_SUMMARY_SCHEMA = (
    "cores array<struct<audit: string, cost: bigint, kept: bigint>>, "
    "cell array<struct<symbol: string, cost: bigint, audit: string>>"
)
_REPAIR_CHOICE_SCHEMA = f"start bigint, section bigint, piece string, first_turn bigint, all_turns bigint, previous {_NEIGHBOR_SCHEMA}"


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), section_bytes: int = SECTION_BYTES
) -> DataFrame:
    """Repair conversations given as rows of ``conv_id, turn, role, text``. Other columns are ignored.

    Turns are ordered by ``turn`` (nulls first), then role and text. Each turn is assigned the first defect that
    applies: ``blank`` (empty or only whitespace), ``duplicate`` (same role and text as an earlier turn) or
    ``truncated`` (no terminal punctuation). Blank and duplicate turns are deleted. Roles are matched by first letter.

    Returns, per ``conv_id``, the counts of these defects, of ``gaps`` in the turn numbers (null on 64-bit overflow)
    and of ``illegal`` role transitions; the ``cost`` and ``audit`` (edit script) of the minimum-cost repair; and the
    ``repaired`` turns, renumbered from 0. A conversation larger than ``section_bytes`` has ``is_whole`` set to false
    and one row per ``section``; sum the counts and concatenate the audits and turns to get the full result. The
    section size does not affect the repair.

    Null roles and texts are treated as empty strings, and null ids form one conversation. A repeated row is a
    duplicate unless it is blank. Texts are never split or shortened, and empty input gives empty output.
    """
    normalized_turns = turns.select(
        struct("conv_id").alias("key"),
        col("turn").cast("long").alias("turn"),
        *(to_valid_utf8(column).alias(column) for column in ("role", "text")),
    )
    size_flags = normalized_turns.groupBy("key").agg(
        (F.sum(_estimate_turn_bytes()) > section_bytes).alias("is_long")
    )
    oversized_keys = materialize(size_flags.filter("is_long"), "long-conversations")
    if oversized_keys.isEmpty():
        return _described(_parse_whole(normalized_turns, costs))
    flagged_turns = lookup_join(
        normalized_turns, oversized_keys, ["key"], "left", spread_by=["turn", "text"]
    )
    whole_repairs = _parse_whole(flagged_turns.filter(col("is_long").isNull()), costs)
    return _described(whole_repairs).unionByName(
        _described(
            _parse_in_sections(flagged_turns.filter("is_long"), costs, section_bytes)
        )
    )


def explode_repaired_turns(repairs: DataFrame) -> DataFrame:
    """Explode the output of :func:`repair_conversations` into ``conv_id, turn, role, text, edit, source_turn`` rows."""
    return repairs.select("conv_id", inline("repaired"))


def build_repair_report(repairs: DataFrame) -> DataFrame:
    """Return one row per conversation with its counts, cost, audit and the SHA-256 of its repaired ``role:text`` lines.

    Partial digests cannot be merged, so an oversized conversation's sections are streamed through a single task.
    """
    lines = transform(
        "repaired", lambda turn: concat(turn["role"], lit(":"), turn["text"])
    )
    serialized = repairs.withColumn("lines", array_join(lines, "\n").cast("binary"))
    digest = sha2("lines", 256).alias("repaired_sha256")
    whole_reports = serialized.filter("is_whole").select(
        "conv_id", *TOTAL_COLUMNS, "audit", digest
    )
    schema = whole_reports.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def merge_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, group in groupby(rows, itemgetter("conv_id")):
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id} | _aggregate_sections(group)], arrow_schema
            )

    sections = serialized.filter(~col("is_whole")).select(
        "conv_id", "section", *TOTAL_COLUMNS, "audit", "lines"
    )
    sorted_sections = sections.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section"
    )
    return whole_reports.unionByName(sorted_sections.mapInArrow(merge_sections, schema))


def _parse_whole(turns: DataFrame, costs: EditCosts) -> DataFrame:
    def compute_repairs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parser = RepairParser(costs)
        result_type = pa.struct({"cost": pa.int64(), "audit": pa.string()})
        for batch in batches:
            encoded = batch.dictionary_encode()
            repairs = [
                get_min_cost_repair(parser.parse(symbols))
                for symbols in encoded.dictionary.to_pylist()
            ]
            yield pa.array(repairs, result_type).take(encoded.indices)

    is_duplicate = (
        row_number().over(Window.partitionBy("key", "role", "text").orderBy("turn")) > 1
    )
    conversations = (
        turns.repartition("key")
        .withColumn("is_repeat", is_duplicate)
        .groupBy("key")
        .agg(_collect_sorted_turns())
    )
    parsed = conversations.withColumn(
        "repair",
        arrow_udf(compute_repairs, "cost bigint, audit string")(_encode_turn_symbols()),
    )
    return parsed.select("key", "turns", "repair.*").withColumns(
        {
            "is_whole": lit(True),
            "section": lit(0).cast("long"),
            "first_turn": lit(0).cast("long"),
            "all_turns": length(replace("audit", lit("D"))),
            "previous": lit(None).cast(_NEIGHBOR_SCHEMA),
        }
    )


def _parse_in_sections(
    turns: DataFrame, costs: EditCosts, section_bytes: int
) -> DataFrame:
    """Parse each section, choose its repair using all section summaries, and expand the chosen abbreviated audit."""
    summary_type = to_arrow_type(StructType.fromDDL(_SECTION_SUMMARY_SCHEMA))
    choice_schema = to_arrow_schema(StructType.fromDDL(_REPAIR_CHOICE_SCHEMA))

    def summarize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parser = RepairParser(costs)
        for batch in batches:
            yield pa.array(
                [
                    _summarize_section(parser, costs, symbols)
                    for symbols in batch.to_pylist()
                ],
                summary_type,
            )

    def choose_repairs(summaries: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            _choose_section_repairs(
                RepairParser(costs), summaries.sort_by("start").to_pylist()
            ),
            choice_schema,
        )

    summarized = _split_into_sections(turns, section_bytes).withColumn(
        "outline", arrow_udf(summarize, _SECTION_SUMMARY_SCHEMA)(_encode_turn_symbols())
    )
    last_turn = _neighbor_struct(element_at("turns", -1)).alias("last")
    sections = materialize(
        summarized.select("key", "start", "turns", "outline.*", last_turn), "sections"
    )
    summaries = sections.select(
        "key", "start", "cell", "last", col("cores.kept").alias("kept")
    )
    core = get("cores", regexp_extract("piece", "[0-9]", 0).cast("int"))
    return sections.join(
        summaries.groupBy("key").applyInArrow(choose_repairs, _REPAIR_CHOICE_SCHEMA),
        "start",
    ).withColumns(
        {
            "is_whole": lit(False),
            "audit": regexp_replace("piece", lit("[DKR][0-9]"), core["audit"]),
            "cost": core["cost"] + costs.insert * (length("piece") - 2),
        }
    )


def _split_into_sections(turns: DataFrame, section_bytes: int) -> DataFrame:
    """Group consecutive turns into ``key, start, turns`` rows, where ``start`` is a unique section id and sort key."""
    # Sorting by source partition id lets even identical rows be split across range partitions.
    sorted_turns = turns.withColumn("origin", spark_partition_id()).orderBy(
        "key", "turn", "role", "text", "origin"
    )
    with_positions = sorted_turns.withColumns(
        {"range": spark_partition_id(), "place": monotonically_increasing_id()}
    )
    indexed_turns = materialize(with_positions, "ordered-turns")
    first_occurrences = (
        indexed_turns.groupBy("key", "role", "text")
        .agg(F.min("place").alias("first"))
        .select("first")
    )
    cumulative_bytes = F.sum(_estimate_turn_bytes()).over(
        Window.partitionBy("range", "key").orderBy("place")
    )
    return (
        indexed_turns.join(first_occurrences, col("place") == col("first"), "left")
        .withColumns(
            {
                "is_repeat": col("first").isNull(),
                "stretch": floor(cumulative_bytes / section_bytes),
            }
        )
        .groupBy("range", "key", "stretch")
        .agg(F.min("place").alias("start"), _collect_sorted_turns())
    )


def _summarize_section(parser: RepairParser, costs: EditCosts, symbols: str) -> dict:
    """Return a section's parse cell with abbreviated audits, and the ``cores`` needed to expand them.

    A core is an audit stripped of leading and trailing insertions. It is abbreviated to its first letter and its rank
    among the section's cores, which preserves its sort order relative to other cores and to insertions.
    """
    cell = parser.parse(symbols)
    core_costs = {}
    for cost, audit in cell.values():
        core_costs[audit.strip("I")] = cost - costs.insert * (
            len(audit) - len(audit.strip("I"))
        )
    abbreviations = {
        core: f"{core[0]}{rank}" for rank, core in enumerate(sorted(core_costs))
    }
    return {
        "cores": [
            (core, core_costs[core], len(core) - core.count("D"))
            for core in abbreviations
        ],
        "cell": [
            (
                symbol,
                cost,
                audit.replace(audit.strip("I"), abbreviations[audit.strip("I")]),
            )
            for symbol, (cost, audit) in cell.items()
        ],
    }


def _choose_section_repairs(parser: RepairParser, summaries: list[dict]) -> list[dict]:
    """Return each section's ``piece`` of the minimum-cost abbreviated audit, with its position and preceding turn."""
    cells = [
        {entry["symbol"]: (entry["cost"], entry["audit"]) for entry in summary["cell"]}
        for summary in summaries
    ]
    section_audits = re.findall(
        "I*[DKR][0-9](?:I*$)?", get_min_cost_repair(parser.join(cells))[1]
    )
    choices, turn_count, previous_turn = [], 0, None
    for section, (summary, audit) in enumerate(
        zip(summaries, section_audits, strict=True)
    ):
        metadata = {
            "start": summary["start"],
            "section": section,
            "first_turn": turn_count,
            "previous": previous_turn,
        }
        choices.append(metadata | {"piece": audit})
        turn_count += audit.count("I") + summary["kept"][int(audit.strip("IDKR"))]
        previous_turn = summary["last"]
    return [choice | {"all_turns": turn_count} for choice in choices]


def _described(parsed: DataFrame) -> DataFrame:
    turns = transform("turns", _neighbor_struct)
    previous_turns = F.slice(concat(array("previous"), turns), 1, size("turns"))

    def count_missing_turns(previous_turn: Column, turn: Column) -> Column:
        return greatest(
            turn["turn"].cast("decimal(20,0)") - previous_turn["turn"] - 1, lit(0)
        ).try_cast("long")

    def is_illegal_transition(previous_turn: Column, turn: Column) -> Column:
        return ~concat(previous_turn["initial"], turn["initial"]).isin(
            *VALID_TRANSITIONS
        )

    def count_occurrences(values: Column, target: object) -> Column:
        return size(F.filter(values, lambda value: value == target)).cast("long")

    return parsed.select(
        "key.conv_id",
        "section",
        "is_whole",
        aggregate(
            zip_with(previous_turns, turns, count_missing_turns),
            lit(0).cast("long"),
            try_add,
        ).alias("gaps"),
        *(
            count_occurrences(col("turns.fault"), defect).alias(defect)
            for defect in DEFECT_COLUMNS
        ),
        count_occurrences(
            zip_with(previous_turns, turns, is_illegal_transition), True
        ).alias("illegal"),
        "cost",
        "audit",
        _apply_turn_edits().alias("repaired"),
    )


def _apply_turn_edits() -> Column:
    """Apply the edits in ``audit`` to ``turns``. Roles alternate so that the conversation ends with the assistant."""

    def apply_edits(edits: Column, turn: Column) -> Column:
        def build_edited_turn(edit: Column) -> Column:
            return struct(edit.alias("edit"), when(edit != "I", turn).alias("source"))

        return transform(array_remove(split(edits, ""), "D"), build_edited_turn)

    def build_output_turn(edited_turn: Column, index: Column) -> Column:
        turn_number = col("first_turn") + index
        source = edited_turn["source"]
        expected_role = when(
            (col("all_turns") - turn_number) % 2 == 1, "assistant"
        ).otherwise("user")
        return struct(
            turn_number.alias("turn"),
            when(edited_turn["edit"] == "K", source["role"])
            .otherwise(expected_role)
            .alias("role"),
            coalesce(source["text"], lit("")).alias("text"),
            edited_turn["edit"].alias("edit"),
            source["turn"].alias("source_turn"),
        )

    edits_by_turn = regexp_extract_all("audit", lit("I*[DKR](?:I*$)?"), 0)
    return transform(
        flatten(zip_with(edits_by_turn, "turns", apply_edits)), build_output_turn
    )


def _aggregate_sections(sections: Iterator[dict]) -> dict:
    totals = Counter()
    audits = []
    digest = hashlib.sha256()
    separator = b""
    for section in sections:
        totals.update(
            {
                name: 2**63 if section[name] is None else section[name]
                for name in TOTAL_COLUMNS
            }
        )
        audits.append(section["audit"])
        if section["lines"]:
            digest.update(separator + section["lines"])
            separator = b"\n"
    in_range_totals = {name: total for name, total in totals.items() if total < 2**63}
    return in_range_totals | {
        "audit": "".join(audits),
        "repaired_sha256": digest.hexdigest(),
    }


def _collect_sorted_turns() -> Column:
    trimmed_text = rtrim("text", lit(_WHITE_SPACE))
    defect = (
        when(trimmed_text == "", "blank")
        .when(col("is_repeat"), "duplicate")
        .when(
            ~substring(trimmed_text.cast("binary"), -1, 1)
            .cast("string")
            .isin(*_SENTENCE_ENDS),
            "truncated",
        )
    )
    turn = struct("turn", "role", "text", "is_repeat", defect.alias("fault"))
    return sort_array(collect_list(turn)).alias("turns")


def _encode_turn_symbols() -> Column:
    def encode_turn(turn: Column) -> Column:
        initial = substring(turn["role"], 1, 1)
        role = when(initial.isin(*"sua"), initial).otherwise(OTHER_ROLE)
        symbol = when(turn["fault"].isNull(), role).when(
            turn["fault"] == "truncated", upper(role)
        )
        return symbol.otherwise(UNUSABLE)

    return array_join(transform("turns", encode_turn), "")


def _neighbor_struct(turn: Column) -> Column:
    return struct(
        turn["turn"].alias("turn"), substring(turn["role"], 1, 1).alias("initial")
    )


def _estimate_turn_bytes() -> Column:
    return (
        octet_length("text").cast("long") + octet_length("role") + _TURN_OVERHEAD_BYTES
    )
