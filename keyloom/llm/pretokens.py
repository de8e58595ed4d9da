"""Vectorized pre-tokenization for byte-level BPE.

The boundaries match those produced by the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
"""

from __future__ import annotations

from functools import cache

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

_LETTER, _NUMBER, _SPACE, _OTHER = range(4)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def find_pretoken_boundaries(
    data: np.ndarray, is_text_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of pre-token boundaries at each byte of UTF-8 ``data`` and after the last.

    ``is_text_boundary`` marks text boundaries in the same way; each text is split independently.
    """
    char_classes = _classify_bytes(data)
    boundaries = is_text_boundary.copy()
    boundaries[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word, attaching it to the word if it is " ".
    is_space = char_classes == _SPACE
    is_last_space = is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:-1]
    is_ascii = data[:-1] < 0x80
    boundaries[:-2] |= is_last_space & is_ascii
    multibyte_ends = np.flatnonzero(is_last_space & ~is_ascii)
    boundaries[
        np.where(
            data[multibyte_ends - 1] >= 0xC0, multibyte_ends - 1, multibyte_ends - 2
        )
    ] = True
    boundaries[1:-1] &= ~(is_last_space & (data[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((data == ord("'")) & boundaries[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        boundaries[matches + 1] = False
        boundaries[matches + 1 + len(suffix)] = True
    return boundaries


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    class_by_byte = bytes(
        _classify_code_point(point) if point < 0x80 else _OTHER for point in range(256)
    )
    char_classes = np.frombuffer(bytearray(data).translate(class_by_byte), np.uint8)
    non_ascii_idx = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[non_ascii_idx]
    code_points = np.frombuffer(
        non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    counts = np.bincount(code_points)
    class_by_code_point = np.zeros(len(counts), np.uint8)
    class_by_code_point[counts > 0] = [
        _classify_code_point(point) for point in np.flatnonzero(counts).tolist()
    ]
    char_classes[non_ascii_idx] = class_by_code_point[code_points][
        np.cumsum(non_ascii_bytes >= 0xC0) - 1
    ]
    return char_classes


@cache
def _classify_code_point(point: int) -> int:
    # Probe the tokenizer directly, because Python uses a different Unicode version.
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for char_class, probe_char in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(pre_tokenize(probe_char + chr(point))) == 1:
            return char_class
    return _SPACE
