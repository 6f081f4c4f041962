"""Vectorized pre-tokenization for byte-level BPE: finds the word boundaries in a block of UTF-8.

A word is an English contraction, a run of letters, digits or other symbols with its leading space, or a run of
whitespace. Whether a word starts at a character depends only on the nearby characters.
"""

from __future__ import annotations

from functools import cache
from itertools import chain

import numpy as np
from tokenizers import Regex, normalizers

from millbook.llm.arrays import ranges

# Bytes of lookahead (two characters) needed to determine whether a word starts at a position.
SPLIT_LOOKAHEAD = 8

_OTHER, _LETTER, _DIGIT, _SPACE = range(4)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
# Bytes that map to themselves in a byte-level vocabulary. The rest map to code points from U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
#: The character that represents each byte in a byte-level vocabulary.
BYTE_SYMBOLS = "".join(
    chr(byte if byte in _PRINTABLE else 0x100 + _UNPRINTABLE.index(byte))
    for byte in range(256)
)


@cache
def character_kinds() -> np.ndarray:
    """Return each code point's character class per ``tokenizers``, whose Unicode version may differ from Python's."""
    # Only the first four Unicode planes contain letters or digits.
    characters = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x40000))))
    char_classes = np.full(0x110000, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_DIGIT, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        matched = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            characters
        )
        char_classes[np.frombuffer(matched.encode("utf-32-le"), "<u4")] = char_class
    return char_classes


def word_starts(
    data: np.ndarray, text_offsets: np.ndarray, char_classes: np.ndarray
) -> np.ndarray:
    """Return a mask of the bytes that start a word, plus a final True. ``text_offsets`` delimit independent texts."""
    size = len(data)
    data = np.pad(data, (0, 3))
    is_text_boundary = np.zeros(len(data), bool)
    is_text_boundary[text_offsets] = is_text_boundary[0] = is_text_boundary[size] = True
    byte_classes = _classify_bytes(data, char_classes)
    is_start = is_text_boundary | (byte_classes != np.roll(byte_classes, 1))

    # Split off the last whitespace character before a word. If it is an ASCII space, it becomes part of that word.
    last_space = np.flatnonzero(
        (byte_classes[:-1] == _SPACE) & is_start[1:] & ~is_text_boundary[1:]
    )
    is_multibyte = data[last_space] >= 0x80
    is_start[
        last_space - is_multibyte - (is_multibyte & (data[last_space - 1] < 0xC0))
    ] = True
    is_start[last_space + 1] = data[last_space] != ord(" ")

    apostrophes = np.flatnonzero((data == ord("'")) & is_start)
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset in range(1, len(contraction)):
            matches = matches[
                (data[matches + offset] == contraction[offset])
                & ~is_text_boundary[matches + offset]
            ]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True
    return is_start[: size + 1]


def _classify_bytes(data: np.ndarray, char_classes: np.ndarray) -> np.ndarray:
    lead_idx = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_idx] >= 0xE0) + (data[lead_idx] >= 0xF0)
    code_points = data[lead_idx] & (0x7F >> widths)
    for offset in range(1, 4):
        code_points = code_points << 6 | data[lead_idx + offset] & 0x3F
    byte_classes = char_classes[data]
    byte_classes[ranges(lead_idx, widths)] = np.repeat(
        char_classes[code_points >> 6 * (4 - widths)], widths
    )
    return byte_classes
