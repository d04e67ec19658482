"""Byte-level BPE encoding by forced boundaries, and decoding.

No merge can join two bytes that stand side by side in no token of the vocabulary, so a text can be
cut between them without changing its encoding. Together with the word boundaries of the tokenizer,
these cuts leave short fragments that repeat a great deal. A task encodes each distinct fragment once
and concatenates the results. Nothing is shuffled.
"""

from __future__ import annotations

import heapq
import json
from dataclasses import dataclass
from functools import partial
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Regex
from tokenizers.normalizers import Replace

from binderlake.llm.arrays import (
    list_offsets,
    to_list_array,
    lengths_to_offsets,
    pack,
    concat_ranges,
    unpack,
)
from binderlake.llm.frames import apply_in_blocks, to_valid_utf8

# A task remembers the encodings of this many short fragments, about 60 MB, and then starts afresh.
_MAX_CACHED_FRAGMENTS = 400_000
_MAX_CACHED_FRAGMENT_BYTES = 32

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# The endings that byte-level tokenizers treat as words of their own.
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
# Unicode has no letters, numbers or spaces beyond its first four planes.
_CLASSIFIED_CODE_POINTS = 0x40000


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer, in the form that tasks need. Its size is that of its file."""

    token_bytes: pa.Array
    byte_ids: list[int]
    merges: dict[tuple[int, int], tuple[int, int]]
    special_ids: dict[bytes, int]
    forced_cuts: np.ndarray
    character_classes: np.ndarray


def load_vocabulary(path: str | PathLike) -> Vocabulary:
    """Read a byte-level BPE file of the ``tokenizers`` library. Other kinds raise ``ValueError``."""
    settings = json.loads(Path(path).read_text(encoding="utf-8"))
    _validate_byte_level_bpe(settings)
    ids = settings["model"]["vocab"]
    alphabet = _byte_alphabet()
    byte_of = {character: byte for byte, character in enumerate(alphabet)}
    tokens = {
        number: bytes(map(byte_of.__getitem__, token)) for token, number in ids.items()
    }
    special_ids = {
        added["content"].encode(): added["id"] for added in settings["added_tokens"]
    }
    tokens |= {number: content for content, number in special_ids.items()}

    forced_cuts = np.ones(1 << 16, bool)
    forced_cuts[
        [
            left << 8 | right
            for token in tokens.values()
            for left, right in zip(token, token[1:])
        ]
    ] = False
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in settings["model"]["merges"]
    )
    return Vocabulary(
        token_bytes=pa.array(
            [tokens.get(number, b"") for number in range(max(tokens) + 2)],
            pa.large_binary(),
        ),
        byte_ids=[ids[character] for character in alphabet],
        merges={
            (ids[left], ids[right]): (rank, ids[left + right])
            for rank, (left, right) in enumerate(pairs)
        },
        special_ids=special_ids,
        forced_cuts=forced_cuts,
        character_classes=_character_classes(),
    )


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids``, the encoding of the whole ``text``, equal to that of the ``tokenizers`` library.

    A null or empty text has no tokens. No special token is added, but one that is spelled out in the
    text gets its id. Each row is encoded on its own, so repeated rows repeat and no rows give no rows.
    """
    encoded = apply_in_blocks(
        partial(_encode_block, vocabulary, {}),
        to_valid_utf8("text"),
        "array<int>",
        1 << 21,
    )
    return documents.withColumn("token_ids", encoded)


def decode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the text of ``token_ids`` with its special tokens.

    A null list gives the empty text, null and unknown ids are skipped, and bytes that are not UTF-8
    become U+FFFD. Each row is decoded on its own, so repeated rows repeat and no rows give no rows.
    """
    return documents.withColumn(
        "decoded",
        apply_in_blocks(partial(_decode_block, vocabulary), col("token_ids"), "string"),
    )


def find_fragment_starts(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Where the fragments of consecutive texts start, followed by the end of the last."""
    specials = _find_special_token_spans(vocabulary, data, offsets)
    fences = np.zeros(len(data) + 1, bool)
    fences[offsets] = fences[specials.ravel()] = True
    cuts = _find_word_boundaries(data, _classify_bytes(vocabulary, data), fences)
    cuts[1:-1] |= vocabulary.forced_cuts.take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    cuts[concat_ranges(specials[:, 0] + 1, specials[:, 1] - specials[:, 0] - 1)] = False
    return np.flatnonzero(cuts)


def _encode_block(
    vocabulary: Vocabulary, remembered: dict[bytes, bytes], texts: pa.Array
) -> pa.Array:
    def encode_new(fragment: bytes) -> bytes:
        encoded = np.array(_apply_merges(vocabulary, fragment), np.int32).tobytes()
        if len(fragment) <= _MAX_CACHED_FRAGMENT_BYTES:
            remembered[fragment] = encoded
        return encoded

    if len(remembered) > _MAX_CACHED_FRAGMENTS:
        remembered.clear()
    data, offsets = unpack(texts)
    starts = find_fragment_starts(vocabulary, data, offsets)
    fragments = pack(data, starts).dictionary_encode()
    distinct = [
        remembered.get(fragment) or encode_new(fragment)
        for fragment in fragments.dictionary.to_numpy(False)
    ]
    ids, id_offsets = unpack(
        pa.array(distinct, pa.large_binary()).take(fragments.indices), np.int32
    )
    return to_list_array(ids, id_offsets[np.searchsorted(starts, offsets)])


def _apply_merges(vocabulary: Vocabulary, fragment: bytes) -> list[int]:
    """Apply the merges to one fragment, lowest rank first and leftmost first, in O(n log n)."""
    if fragment in vocabulary.special_ids:
        return [vocabulary.special_ids[fragment]]
    merge_of = vocabulary.merges.get
    ids = [None, *map(vocabulary.byte_ids.__getitem__, fragment), None]
    before = list(range(-1, len(ids)))
    after = list(range(1, len(ids) + 1))
    queue = [
        (merge, place)
        for place, pair in enumerate(zip(ids, ids[1:]))
        if (merge := merge_of(pair))
    ]
    heapq.heapify(queue)
    while queue:
        merge, place = heapq.heappop(queue)
        absorbed = after[place]
        if merge_of((ids[place], ids[absorbed])) is not merge:
            continue
        ids[place], ids[absorbed] = merge[1], None
        after[place] = after[absorbed]
        before[after[place]] = place
        for left in (before[place], place):
            if next_merge := merge_of((ids[left], ids[after[left]])):
                heapq.heappush(queue, (next_merge, left))
    return [number for number in ids if number is not None]


def _find_word_boundaries(
    data: np.ndarray, classes: np.ndarray, fences: np.ndarray
) -> np.ndarray:
    """The cuts of the byte-level split pattern, within the stretches that ``fences`` delimit.

    Words are runs of one class. The last white space before a word leaves its run, and joins the word
    if it is a plain space. A contraction is a word if its apostrophe starts one.
    """
    cuts = fences.copy()
    cuts[1:-1] |= classes[1:] != classes[:-1]
    is_space = classes == _SPACE
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~fences[1:-1])
    cuts[last_spaces[data[last_spaces] == ord(" ")] + 1] = False
    while (inside_character := data[last_spaces] >> 6 == 2).any():
        last_spaces -= inside_character
    cuts[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & cuts[:-1])
    for contraction in _CONTRACTIONS:
        found = _filter_full_matches(data, fences, apostrophes, contraction)
        cuts[found + 1] = False
        cuts[found + len(contraction)] = True
    return cuts


def _filter_full_matches(
    data: np.ndarray, fences: np.ndarray, starts: np.ndarray, wanted: bytes
) -> np.ndarray:
    """Those of the places of ``wanted``'s first byte where its other bytes follow before any fence."""
    for step, byte in enumerate(wanted[1:], 1):
        starts = starts[~fences[starts + step]]
        starts = starts[data[starts + step] == byte]
    return starts


def _find_special_token_spans(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """The start and end of each special token in the texts. The leftmost wins, then the longest."""
    fences = np.zeros(len(data) + 1, bool)
    fences[offsets] = True
    ends = {}
    for token in sorted(vocabulary.special_ids, key=len):
        found = _filter_full_matches(
            data, fences, np.flatnonzero(data == token[0]), token
        )
        ends |= {start: start + len(token) for start in found.tolist()}
    spans = []
    for start, end in sorted(ends.items()):
        if not spans or start >= spans[-1][1]:
            spans.append((start, end))
    return np.array(spans, np.int64).reshape(-1, 2)


def _classify_bytes(vocabulary: Vocabulary, data: np.ndarray) -> np.ndarray:
    """For each byte, the class of the character that it is part of."""
    classes = vocabulary.character_classes.take(data)
    wide = np.flatnonzero(data > 127)
    code_points = np.frombuffer(
        data[wide].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    classes[wide] = vocabulary.character_classes.take(code_points, mode="clip")[
        np.cumsum(data[wide] >= 0xC0) - 1
    ]
    return classes


def _decode_block(vocabulary: Vocabulary, token_ids: pa.Array) -> pa.Array:
    nothing = len(vocabulary.token_bytes) - 1
    ids = pc.list_flatten(token_ids).fill_null(nothing).to_numpy()
    data, offsets = unpack(
        vocabulary.token_bytes.take(np.where((ids < 0) | (ids > nothing), nothing, ids))
    )
    texts = pack(data, offsets[list_offsets(token_ids)]).to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _byte_alphabet() -> list[str]:
    """The character that stands for each byte in a vocabulary file: itself if it is visible."""
    is_hidden = np.array(
        [not chr(byte).isprintable() or byte == ord(" ") for byte in range(256)]
    )
    return list(
        map(
            chr,
            np.where(
                is_hidden, 256 + lengths_to_offsets(is_hidden)[:-1], np.arange(256)
            ),
        )
    )


def _character_classes() -> np.ndarray:
    """The class of each code point, by the Unicode version of the library that defines the file format."""
    characters = "".join(
        map(chr, [*range(0xD800), *range(0xE000, _CLASSIFIED_CODE_POINTS)])
    )
    classes = np.full(_CLASSIFIED_CODE_POINTS, _OTHER, np.uint8)
    for kind, others in ((_LETTER, r"\P{L}+"), (_NUMBER, r"\P{N}+"), (_SPACE, r"\S+")):
        members = Replace(Regex(others), "").normalize_str(characters)
        classes[np.frombuffer(members.encode("utf-32-le"), "<u4")] = kind
    return classes


def _validate_byte_level_bpe(settings: dict) -> None:
    model = settings["model"]
    splitter = settings["pre_tokenizer"] or {}
    options = [
        settings["normalizer"],
        splitter.get("add_prefix_space"),
        not splitter.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            added[option]
            for added in settings["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if model["type"] != "BPE" or splitter.get("type") != "ByteLevel" or any(options):
        raise ValueError(
            "Only byte-level BPE without normalization, prefixes, suffixes or dropout is supported."
        )
