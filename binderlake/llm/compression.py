"""Measure how much a text overlaps with a zstandard dictionary by its compressed size."""

from __future__ import annotations

from collections.abc import Callable

import zstandard

# zstandard does not search for matches in the last bytes of an input or dictionary, and stores an input
# uncompressed unless compression saves a few bytes. Highly compressible padding removes both effects for short texts.
_TEXT_PADDING = b"\x00" * 64
_DICTIONARY_PADDING = b"\x01" * 8


def make_compressed_size_fn(
    content: bytes, *, thorough: bool
) -> Callable[[bytes], int]:
    """Return a function that computes a text's compressed size in bytes, using ``content`` as a raw dictionary.

    With ``thorough=True``, the search finds the longest matches in a large dictionary. Otherwise the fast
    strategy stores literals without entropy coding, so each matched byte saves a full byte.
    """
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2 if thorough else zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=4,
        search_log=5,
        hash_log=14,
        chain_log=14,
        window_log=max(17, len(content).bit_length() + 2),
        write_content_size=False,
    )
    padded = _DICTIONARY_PADDING + content + _DICTIONARY_PADDING
    dictionary = zstandard.ZstdCompressionDict(
        padded, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress
    overhead = len(compress(_TEXT_PADDING))
    return lambda text: len(compress(text + _TEXT_PADDING)) - overhead
