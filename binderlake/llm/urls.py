"""Allow and block lists for URLs, answered by Bloom filter cascades. Only built-in functions are used.

A URL could be listed under a few keys: an ending of its host followed by a beginning of its path.
The keys of all URLs are the universe of a cascade that knows exactly which of them are rules. So the
pages are judged where they lie, with no join and no shuffle, however many of them share a host.
Only a list too long for a cascade that every task can hold is joined instead, with the same results.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    inline,
    left,
    length,
    lit,
    regexp_extract,
    replace,
    struct,
    transform,
    translate,
    when,
)

from binderlake.functions.core import nested_literal
from binderlake.llm.bloom import MAX_BITS, CascadeTooLargeError, build_cascade
from binderlake.llm.frames import working_tables
from binderlake.operators.joins import lookup_join
from binderlake.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, max_bits: int = MAX_BITS
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the ``rule`` that fits it and the ``verdict``.

    ``rules`` has ``host, path, verdict``. A rule fits its host and all subdomains if the URL's path starts
    with the rule's, which is empty, null or begins with a slash. The longest rule wins, then the one with
    the longer host; one that is listed with both verdicts blocks. Rules without a host or verdict are
    ignored. Hosts are compared with A-Z in lower case, paths exactly.

    Where no rule fits, ``rule`` is null and the verdict is ``default``. A URL that is null or has no
    ``://`` has an empty host and path. Repeated rows repeat, and either table may be empty. ``pages`` is
    read more than once and must hold the same URLs each time. ``max_bits`` bounds the size of a cascade,
    not the number of rules.
    """
    parts = {
        "host": _ascii_lower(
            regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, 1)
        ),
        "path": regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, 2),
    }
    located = pages.withColumns(parts)
    listed = rules.filter(
        (col("host") != "") & col("verdict").isin(ALLOW, BLOCK)
    ).select(
        concat_ws("", _ascii_lower(col("host")), "path").alias("key"),
        _label_count(col("host")).alias("labels"),
        coalesce(length("path"), lit(0)).alias("path_length"),
        "verdict",
    )
    keys = _build_candidate_keys(
        [
            shape.asDict()
            for shape in listed.select("labels", "path_length").distinct().collect()
        ]
    )
    try:
        with working_tables(pages.sparkSession) as store:
            is_rule = build_cascade(
                listed,
                located.select(explode(keys["key"]).alias("key")),
                store,
                max_bits,
            )
            blocks = build_cascade(
                listed.filter(col("verdict") == BLOCK), listed, store, max_bits
            )
    except CascadeTooLargeError:
        return _apply_rules_by_join(located, listed, keys, default)

    longest = array_max(
        F.filter(keys, lambda candidate: is_rule.contains(candidate["key"]))
    )["key"]
    rule = col("rule")
    verdict = (
        when(rule.isNull(), default).when(blocks.contains(rule), BLOCK).otherwise(ALLOW)
    )
    return located.withColumn("rule", longest).withColumn("verdict", verdict)


def _apply_rules_by_join(
    located: DataFrame, listed: DataFrame, keys: Column, default: str
) -> DataFrame:
    """Judge each distinct address once. A key that many addresses share, or an address of many pages, is salted."""
    address = ["host", "path"]
    strictest = (
        when(bool_or(col("verdict") == BLOCK), BLOCK).otherwise(ALLOW).alias("verdict")
    )
    candidates = materialize(
        located.select(address).distinct().select(*address, inline(keys)), "url-keys"
    )
    fitting = lookup_join(
        candidates, listed.groupBy("key").agg(strictest), ["key"], spread_by=address
    )
    longest = fitting.groupBy(address).agg(
        F.max(struct("length", "labels", "key", "verdict")).alias("fit")
    )
    packed = located.select(*address, struct("*").alias("page"))
    joined = lookup_join(packed, longest, address, "left", spread_by=["page.url"])
    verdict = coalesce("fit.verdict", lit(default))
    judged = col("page").withField("rule", col("fit.key")).withField("verdict", verdict)
    return joined.select(judged.alias("page")).select("page.*")


def _build_candidate_keys(shapes: list[dict]) -> Column:
    """A URL's key for each shape that some rule has, as structs that sort by precedence."""
    host, path = col("host"), col("path")

    def fits(shape: Column) -> Column:
        return (shape["path_length"] <= length(path)) & (
            shape["labels"] <= _label_count(host)
        )

    def candidate(shape: Column) -> Column:
        ending = call_function("substring_index", host, lit("."), -shape["labels"])
        key = concat(ending, left(path, shape["path_length"]))
        return struct(
            length(key).alias("length"),
            shape["labels"].alias("labels"),
            key.alias("key"),
        )

    return transform(
        F.filter(
            nested_literal(shapes, "array<struct<labels int, path_length int>>"), fits
        ),
        candidate,
    )


def _label_count(host: Column) -> Column:
    return length(host) - length(replace(host, lit("."))) + 1


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
