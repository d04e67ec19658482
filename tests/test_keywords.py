"""Tests for loading and matching default and custom keyword lists of any size."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import sort_array

from binderlake.operators import keywords
from binderlake.sources.tables import open_tables, override_tables
from tests.awkward_tables import TERMS
from tests.support import assert_same_rows, make_dataframes, rows_of


def test_get_keyword_terms_reads_source_or_falls_back_to_defaults(spark, awkward_dir):
    assert_same_rows(
        keywords.get_keyword_terms(open_tables(spark, awkward_dir)), list(zip(TERMS))
    )
    assert_same_rows(
        keywords.get_keyword_terms(make_dataframes(spark, card=[])),
        list(zip(keywords.DEFAULT_TERMS)),
    )


@pytest.mark.parametrize("max_terms", [keywords.MAX_TERMS, 0])
def test_match_card_terms_with_inline_and_join_strategies(
    spark, awkward_dir, max_terms
):
    terms = [*TERMS, "", " ", "d\ndusk", "n \U0001f600", "long " * 40]
    tables = override_tables(
        open_tables(spark, awkward_dir),
        **make_dataframes(spark, keyword_terms=[{"term": term} for term in terms]),
    )
    expected = [
        (
            card_id,
            sorted(
                term
                for term in terms
                if text is not None and term.lower() in text.lower()
            ),
        )
        for card_id, text in rows_of(tables["card"], "card_id", "text")
    ]
    assert_same_rows(
        keywords.match_card_terms(tables, max_terms).select(
            "card_id", sort_array("terms")
        ),
        expected,
    )
