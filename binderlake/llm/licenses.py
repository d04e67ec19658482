"""License detection using conditional compression.

The text spans around license keywords (cues) are the candidate blocks. Each block is compressed with each
template as a raw zstandard dictionary, and the templates are ranked by bytes saved. They are then aligned
with the block word by word in rank order, and the first valid match wins. A match is valid if the
differences are small and none changes the meaning (a version, a condition, a negation or a longer name).
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, sort_array
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from binderlake.llm.compression import make_compressed_size_fn
from binderlake.llm.frames import apply_in_blocks, to_valid_utf8
from binderlake.llm.license_templates import TEMPLATES, Template

# Every template contains one of these keywords. Only the text around them is scanned.
LICENSE_CUE_PATTERN = r"(?i)licen[cs]|copyright|rights|permission|distribut|released|commons|domain|\bcc[ -]?(?:by|0)|gpl"

# Matches dotted numbers and runs of letters. The "v" in "GPLv3" and the "+" in "GPL-2.0+" are separate tokens.
_WORD_RE = re.compile(r"\d+(?:\.\d+)*|(?<=\d)\+|[^\W\d_]+?(?=v\d)|[^\W\d_]+")
_TOKEN_REPLACEMENTS = {"v": (), "version": (), "+": ("or", "later")}
_CONJUNCTIONS = frozenset({"or", "and"})
# Adding or dropping one of these changes what a statement means.
_NEGATION_WORDS = frozenset({"no", "not", "never", "non", "only", "except"})
# A negation shortly before a match in the same sentence invalidates it, even across line breaks and comment markers.
_NEGATION_RE = re.compile(
    r"(?i)(?:\bnot|\bnever|\bno longer|n['’]t)(?:[\s*#/>]++\w+){0,2}[\s*#/>]+\Z"
)
# Skip alignment for templates that achieve less than this fraction of their maximum saving.
_MIN_COMPRESSION_SAVING = 0.25

_FINDINGS_SCHEMA = """array<struct<
    start int, end int, license string, saving double, similarity double, missing array<string>, added array<string>
>>"""


class _Finding(NamedTuple):
    start: int
    end: int
    license: str
    saving: float
    similarity: float
    missing: list[str]
    added: list[str]


class _Word(NamedTuple):
    text: str
    start: int
    end: int
    is_hyphenated: bool = False


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_similarity: float = 0.8,
    cues: str = LICENSE_CUE_PATTERN,
) -> DataFrame:
    """Scan the full ``text`` and add ``findings`` and ``licenses`` (the sorted, distinct license names).

    Each finding has ``start`` and ``end`` offsets in code points, the ``license``, the compression ``saving``
    as a fraction of the template's maximum, the word ``similarity``, and the ``missing`` and ``added`` words.
    If several templates match the same words, the one that saves the most bytes wins, with ties going to the first.

    Null or empty text yields two empty arrays. Rows are scanned independently, without a shuffle, so
    duplicate rows are preserved and empty input produces empty output.
    """
    if licenses_without_cue := [
        template.license
        for template in templates
        if not re.search(cues, template.wording)
    ]:
        raise ValueError(
            f"No cue leads to the templates of {', '.join(licenses_without_cue)}."
        )
    arrow_type = to_arrow_type(DataType.fromDDL(_FINDINGS_SCHEMA))

    def scan_batch(texts: pa.Array) -> pa.Array:
        scanner = _LicenseScanner(templates, min_similarity, cues)
        cue_mask = pc.match_substring_regex(texts, cues).to_pylist()
        return pa.array(
            [
                scanner.scan(text.as_py()) if has_cue else []
                for text, has_cue in zip(texts, cue_mask)
            ],
            arrow_type,
        )

    scanned = documents.withColumn(
        "findings",
        apply_in_blocks(scan_batch, to_valid_utf8("text"), _FINDINGS_SCHEMA, 1 << 22),
    )
    return scanned.withColumn(
        "licenses", sort_array(array_distinct("findings.license"))
    )


class _LicenseScanner:
    """Matches text against license templates. Holds their compressors, which only exist inside a task."""

    def __init__(self, templates: Sequence[Template], min_similarity: float, cues: str):
        self._templates = templates
        self._min_similarity = min_similarity
        self._cues = re.compile(cues)
        self._wordings = [
            [word.text for word in _tokenize(template.wording)]
            for template in templates
        ]
        self._essentials = [
            {word.text for word in _tokenize(template.essential)}
            for template in templates
        ]
        self._leads = [
            [word.text for word in _tokenize(template.lead)] for template in templates
        ]
        self._names = set().union(*self._essentials)
        self._plain_size = make_compressed_size_fn(b"", thorough=False)
        encoded_templates = [
            _encode_words(template_words) for template_words in self._wordings
        ]
        self._sizes = [
            make_compressed_size_fn(encoded, thorough=False)
            for encoded in encoded_templates
        ]
        self._possible = [
            max(self._plain_size(encoded) - size_fn(encoded), 1)
            for size_fn, encoded in zip(self._sizes, encoded_templates)
        ]
        # Line breaks and comment markers can make a statement 50% longer than its template.
        cue_gap_lengths = [
            len(part)
            for template in templates
            for part in self._cues.split(template.wording)
        ]
        self._reach = max(cue_gap_lengths, default=0) * 3 // 2 + 40
        self._longest = (
            max((len(template.wording) for template in templates), default=0) * 3 // 2
            + 40
        )

    def scan(self, text: str) -> list[_Finding]:
        matches = sorted(
            match
            for block in self._blocks(text)
            for match in self._matches(_tokenize(text, *block))
        )
        findings: list[_Finding] = []
        for match in matches:
            if not findings or match.start >= findings[-1].end:
                findings.append(match)
            elif match.end - match.start > findings[-1].end - findings[-1].start:
                # A block boundary truncated a statement that another block contains in full.
                findings[-1] = match
        return [
            finding
            for finding in findings
            if not _NEGATION_RE.search(text, max(finding.start - 60, 0), finding.start)
        ]

    def _blocks(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the spans around cues, splitting long ones into windows that overlap by the maximum statement length."""
        spans: list[list[int]] = []
        for cue in self._cues.finditer(text):
            if not spans or cue.start() - self._reach > spans[-1][1]:
                spans.append([max(cue.start() - self._reach, 0), 0])
            spans[-1][1] = cue.end() + self._reach
        for start, end in spans:
            for window_start in range(
                start, max(end - self._longest, start + 1), self._longest
            ):
                yield window_start, min(window_start + 2 * self._longest, end)

    def _matches(self, block: list[_Word]) -> Iterator[_Finding]:
        """Yield the best match in a block, then repeat on the words before and after it."""
        pending = [block]
        while pending:
            words = pending.pop()
            for template_idx, saving in self._ranking(words):
                if finding := self._confirm(template_idx, saving, words):
                    yield finding
                    pending.append(
                        [word for word in words if word.end <= finding.start]
                    )
                    pending.append(
                        self._continued(
                            template_idx,
                            [word for word in words if word.start >= finding.end],
                        )
                    )
                    break

    def _ranking(self, block: list[_Word]) -> list[tuple[int, float]]:
        """Return (index, fraction of maximum saving) for each candidate template, by descending bytes saved."""
        encoded = _encode_words([word.text for word in block])
        if not self._cues.search(encoded.decode()):
            return []
        baseline_size = self._plain_size(encoded)
        sizes = sorted(
            (size_fn(encoded), template_idx)
            for template_idx, size_fn in enumerate(self._sizes)
        )
        savings = (
            (template_idx, (baseline_size - size) / self._possible[template_idx])
            for size, template_idx in sizes
        )
        return [
            (template_idx, saving)
            for template_idx, saving in savings
            if saving >= _MIN_COMPRESSION_SAVING
        ]

    def _continued(self, template_idx: int, remaining: list[_Word]) -> list[_Word]:
        """Return the words after a match, replacing a leading "or" or "and" with the template's lead-in phrase."""
        if not remaining or remaining[0].text not in _CONJUNCTIONS:
            return remaining
        return [
            *(remaining[0]._replace(text=word) for word in self._leads[template_idx]),
            *remaining[1:],
        ]

    def _confirm(
        self, template_idx: int, saving: float, block: list[_Word]
    ) -> _Finding | None:
        """Align a block with a template and return a finding, or None if the differences rule out a match."""
        template_words = self._wordings[template_idx]
        words = [word.text for word in block]
        # Skip the alignment if the block is missing an essential word.
        if (
            self._essentials[template_idx]
            .intersection(template_words)
            .difference(words)
        ):
            return None
        anchor = SequenceMatcher(
            None, template_words, words, autojunk=False
        ).find_longest_match()
        margin = 2 + len(template_words) // 5
        offset = max(anchor.b - anchor.a - margin, 0)
        matcher = SequenceMatcher(
            None,
            template_words,
            words[offset : anchor.b - anchor.a + len(template_words) + margin],
            autojunk=False,
        )
        alignment = {
            run.a + i: offset + run.b + i
            for run in matcher.get_matching_blocks()
            for i in range(run.size)
        }
        if not alignment:
            return None
        matched_positions = set(alignment.values())
        first = min(matched_positions)
        last = max(matched_positions)
        missing = [
            word
            for position, word in enumerate(template_words)
            if position not in alignment
        ]
        added = [
            words[position]
            for position in range(first, last)
            if position not in matched_positions
        ]
        similarity = (
            2 * len(alignment) / (2 * len(alignment) + len(missing) + len(added))
        )
        conflicting = {
            word for word in added if word in self._names or word[0].isdigit()
        }.difference(template_words)
        missing_essentials = self._essentials[template_idx].intersection(missing)
        if (
            similarity < self._min_similarity
            or conflicting
            or missing_essentials
            or _NEGATION_WORDS.intersection(missing + added)
        ):
            return None
        if block[last].is_hyphenated:
            return None
        span = (block[first].start, block[last].end)
        license_name = self._templates[template_idx].license
        return _Finding(
            *span, license_name, min(saving, 1.0), similarity, missing, added
        )


def _tokenize(text: str, start: int = 0, end: int | None = None) -> list[_Word]:
    """Return the words that start in a span, normalizing case, the spelling "licence" and versions ("2.0" vs. "v2")."""
    words = []
    for match in _WORD_RE.finditer(text, start):
        if end is not None and match.start() >= end:
            break
        word = match[0].lower().replace("licenc", "licens").removesuffix(".0")
        is_hyphenated = (
            text.startswith("-", match.end())
            and text[match.end() + 1 : match.end() + 2].isalnum()
        )
        words += (
            _Word(token, *match.span(), is_hyphenated)
            for token in _TOKEN_REPLACEMENTS.get(word, [word])
        )
    return words


def _encode_words(words: list[str]) -> bytes:
    return " ".join(["", *words, ""]).encode()
