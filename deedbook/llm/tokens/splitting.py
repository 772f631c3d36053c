"""Pre-tokenization for byte-level BPE, pinned to the Unicode 16 character tables.

Character categories determine where text is split, and therefore its token IDs. tiktoken uses
Unicode 16, while the `regex` package tracks later versions. To match tiktoken, letters and digits
added after Unicode 16 are treated as symbols, like any other unassigned character.
"""

import regex

from deedbook.llm.tokens.fragments import SPLIT_PATTERN

# Hexadecimal code point ranges assigned after Unicode 16, keyed by general category.
_NEWER_UNICODE_RANGES = {
    r"\p{L}": """558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
        107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8
        16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191
        191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
        1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
        2CEA2-2CEAD 323B0-33479 3D000-3FC3F""",
    r"\p{N}": "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6",
}


def _pinned(pattern: str) -> regex.Pattern:
    for category, hex_ranges in _NEWER_UNICODE_RANGES.items():
        char_ranges = regex.sub(
            r"(\w+)\s*", lambda match: chr(int(match[1], 16)), hex_ranges
        )
        pattern = pattern.replace(category, f"[{category}--[{char_ranges}]]")
    return regex.compile(pattern, regex.VERSION1)


_ASCII_PIECES = regex.compile(SPLIT_PATTERN)
_ANY_PIECES = _pinned(SPLIT_PATTERN)


def split_into_pieces(text: str) -> list[str]:
    """Return the matches of `SPLIT_PATTERN`, which concatenate to the original text."""
    return (_ASCII_PIECES if text.isascii() else _ANY_PIECES).findall(text)
