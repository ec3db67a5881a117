r"""Pre-tokenization: split text into the words that a byte-level tokenizer encodes independently.

This is a vectorized equivalent of the following pattern, based on each byte's character class::

    '(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
import sys
from functools import cache

import numpy as np
import regex

# Letters and digits added after Unicode 16. The ``tokenizers`` library treats them as symbols.
_NEWER_CODE_POINTS = """
0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
2B81E 2CEA2-2CEAD 323B0-33479
"""
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_SYMBOL, _LETTER, _NUMBER, _BLANK = range(4)


@cache
def _code_point_classes() -> np.ndarray:
    newer = re.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_CODE_POINTS
    )
    characters = re.sub(f"[{newer}]", "?", "".join(map(chr, range(sys.maxunicode + 1))))
    classes = np.full(len(characters), _SYMBOL, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_BLANK, r"\s+"),
    ):
        for match in regex.finditer(pattern, characters):
            classes[match.start() : match.end()] = char_class
    return classes


def _byte_classes(data: np.ndarray) -> np.ndarray:
    """Map each byte of UTF-8 text to the class of the character it belongs to."""
    table = _code_point_classes()
    classes = np.frombuffer(bytearray(data).translate(table[:256]), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    classes[non_ascii] = table[code_points][np.cumsum(data[non_ascii] >= 0xC0) - 1]
    return classes


def word_starts(text: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that start a word, with a trailing True for the end.

    ``text`` holds concatenated texts delimited by ``offsets``.
    """
    data = np.frombuffer(text, np.uint8)
    classes = _byte_classes(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_start = is_boundary.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word. A space becomes that word's prefix,
    # while any other whitespace character becomes a separate word.
    last_whitespace = np.flatnonzero(
        (classes == _BLANK) & is_start[1:] & ~is_boundary[1:]
    )
    is_start[last_whitespace + 1] = data[last_whitespace] != ord(" ")
    while (is_continuation_byte := data[last_whitespace] >> 6 == 0b10).any():
        last_whitespace -= is_continuation_byte
    is_start[last_whitespace] = True

    apostrophes = np.flatnonzero(is_start[:-1] & (data == ord("'")))
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for pos, byte in enumerate(contraction[1:], start=1):
            matches = matches[~is_boundary[matches + pos]]
            matches = matches[data[matches + pos] == byte]
        is_start[matches + 1] = False
        is_start[matches + len(contraction)] = True
    return is_start
