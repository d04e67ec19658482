"""Tests that license statements are detected regardless of formatting, without false positives on similar wording."""

from __future__ import annotations

import textwrap

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from binderlake.llm import licenses
from binderlake.llm.license_templates import TEMPLATES, Template
from binderlake.llm.licenses import scan_licenses
from binderlake.llm.queries import detect_document_licenses
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    prose,
    collect_checked_rows,
)
from tests.support import rows_of

STATEMENTS = {
    "Released under the MIT License.": ["MIT"],
    "LICENCED UNDER THE APACHE LICENCE, V2": ["Apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0"
    ],
    "Distributed under the GPLv2.": ["GPL-2.0"],
    "Licensed under CC BY-NC 4.0. All rights reserved.": [
        "CC-BY-NC-4.0",
        "LicenseRef-All-Rights-Reserved",
    ],
    "All rights reserved. " * 300: ["LicenseRef-All-Rights-Reserved"],
    "This is not licensed under the MIT License.": [],
    "# This is not\n# licensed under the MIT License.": [],
    "Licensed under the Apache License, Version 1.1": [],
    "SPDX-License-Identifier: GPL-3.0-or-later": ["GPL-3.0-or-later"],
    "SPDX-License-Identifier: GPL-2.0+": ["GPL-2.0-or-later"],
    "SPDX-License-Identifier: MIT-0": ["MIT-0"],
    "SPDX-License-Identifier: MIT-CMU": [],
    "SPDX-License-Identifier: Apache-2.0 OR MIT": ["Apache-2.0", "MIT"],
    "SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND ISC": ["GPL-2.0", "ISC", "MIT"],
    "Licensed under the MIT License or the Apache License, Version 2.0.": [
        "Apache-2.0",
        "MIT",
    ],
    "GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007": ["LGPL-3.0"],
    "Some rights reserved.": [],
    "They lost a driving license under the bridge.": [],
}


def test_scans_statements_templates_and_edge_cases(spark):
    commented_templates = {
        textwrap.indent(textwrap.fill(template.wording, 60), " * "): [template.license]
        for template in TEMPLATES
    }
    prefix, suffix = prose(1, 300), prose(2, 300)
    expected = {
        f"{prefix}\n{text}\n{suffix}": license_ids
        for text, license_ids in (STATEMENTS | commented_templates).items()
    }
    rows = [*enumerate(expected), *make_edge_case_rows(-20)]
    actual = collect_checked_rows(
        scan_licenses(documents(spark, rows).withColumn("licenses", lit("old")))
    )
    assert len(actual) == len(rows)
    assert [row["licenses"] for row in actual] == [
        expected.get(row["text"], []) for row in actual
    ]


def test_rejected_higher_ranked_templates_do_not_mask_valid_match(spark):
    # Synthetic notice. No template has this Creative Commons version, but many are near matches.
    text = (
        "Text licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 2.5. "
        "Code licensed under the MIT License."
    )
    (row,) = collect_checked_rows(scan_licenses(documents(spark, [(1, text)])))
    assert row["licenses"] == ["MIT"]


def test_ranked_search_matches_exhaustive_alignment(spark, sample_dir, monkeypatch):
    def rank_by_matching_words(scanner, block) -> list[tuple[int, float]]:
        alignments = {
            index: scanner._confirm(index, 1.0, block)
            for index in range(len(TEMPLATES))
        }
        sort_keys = {
            i: len(finding.missing) - len(scanner._wordings[i])
            for i, finding in alignments.items()
            if finding
        }
        return [(index, 1.0) for index in sorted(sort_keys, key=sort_keys.get)]

    actual = rows_of(detect_document_licenses(spark, sample_dir), "doc_id", "licenses")
    monkeypatch.setattr(licenses._LicenseScanner, "_ranking", rank_by_matching_words)
    scanner = licenses._LicenseScanner(TEMPLATES, 0.8, licenses.LICENSE_CUE_PATTERN)

    def detect_licenses(text: str) -> list[str]:
        return sorted({finding.license for finding in scanner.scan(text)})

    texts = rows_of(pq.read_table(f"{sample_dir}/documents.parquet"), "doc_id", "text")
    assert any(license_ids for _, license_ids in actual) and actual == [
        (doc_id, detect_licenses(text)) for doc_id, text in texts
    ]
    assert {text: detect_licenses(text) for text in STATEMENTS} == STATEMENTS


def test_ranks_by_compression_savings_then_template_order(spark):
    # Synthetic licenses.
    base_text = "Permission to brew is granted to everyone"
    templates = [
        Template("First", base_text),
        Template("Second", base_text),
        Template("Long", f"{base_text} who shares the beer"),
    ]
    df = documents(spark, [(1, f"{base_text}."), (2, templates[-1].wording)])
    assert [
        row["licenses"] for row in collect_checked_rows(scan_licenses(df, templates))
    ] == [["First"], ["Long"]]


def test_finding_reports_offsets_and_template_diff(spark):
    text = f"{prose(1, 30_000)} Released under the MIT License."
    ((finding,),) = (
        row["findings"]
        for row in collect_checked_rows(scan_licenses(documents(spark, [(1, text)])))
    )
    assert text[finding["start"] : finding["end"]] == "under the MIT License"
    assert (finding["missing"], finding["added"], finding["similarity"]) == (
        ["licensed"],
        [],
        8 / 9,
    )


def test_handles_empty_input_and_rejects_template_without_cue(spark):
    assert collect_checked_rows(scan_licenses(documents(spark, []))) == []
    with pytest.raises(ValueError, match="Beer"):
        scan_licenses(documents(spark, []), [Template("Beer", "Buy me a drink.")])
