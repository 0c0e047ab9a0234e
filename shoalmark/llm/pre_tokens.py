"""Pre-tokenization that produces the same splits as tiktoken.

Character classes such as letters and digits depend on the Unicode version, which often differs
between regex engines. Token IDs must match those the model was trained on, so characters that
``regex`` and tiktoken classify differently are replaced during matching with a substitute that both
engines classify the way tiktoken classifies the original.
"""

from __future__ import annotations

import sys

import numpy as np
import regex
import tiktoken

_UNICODE_CLASS = r"\\[pP]\{[^}]+\}"
_SURROGATES = slice(0xD800, 0xE000)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def all_unicode_characters() -> str:
    """Return every character encodable in UTF-8, in code point order."""
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    return code_points.tobytes().decode("utf-32-le")


def _match_with_tiktoken(pattern: str, text: str) -> str:
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return bytes(encoding.encode_ordinary(text)).decode()


def _build_substitutions(pattern: str) -> dict[int, int]:
    """Map each code point the engines classify differently under ``pattern`` to a substitute."""
    characters = all_unicode_characters()
    regex_masks, tiktoken_masks = np.zeros((2, sys.maxunicode + 1), np.uint32)
    for bit, char_class in enumerate(set(regex.findall(_UNICODE_CLASS, pattern))):
        regex_masks[
            _code_points("".join(regex.findall(f"{char_class}+", characters)))
        ] |= (1 << bit)
        tiktoken_masks[_code_points(_match_with_tiktoken(char_class, characters))] |= (
            1 << bit
        )
    is_same = regex_masks == tiktoken_masks
    # Use the highest code point per class mask: it is least likely to be a literal in the pattern.
    substitutes = {
        mask: np.flatnonzero(is_same & (regex_masks == mask))[-1]
        for mask in set(tiktoken_masks[~is_same])
    }
    return {
        int(code_point): int(substitutes[tiktoken_masks[code_point]])
        for code_point in np.flatnonzero(~is_same)
    }


class PreTokenizer:
    """Split text into pre-tokens using a regex pattern."""

    def __init__(self, pattern: str):
        self.pattern = regex.compile(pattern)
        self.stand_ins = _build_substitutions(pattern)
        self.is_disputed = np.zeros(sys.maxunicode + 1, bool)
        self.is_disputed[[*self.stand_ins]] = True

    def __call__(self, text: str) -> list[str]:
        if text.isascii() or not self.is_disputed.take(_code_points(text)).any():
            return self.pattern.findall(text)
        matches = self.pattern.finditer(text.translate(self.stand_ins))
        return [text[match.start() : match.end()] for match in matches]
