"""Pre-tokenization: splitting text into the pieces that byte-pair encoding merges independently.

Token ids depend on which characters count as letters and digits, and each Unicode version adds
more. The character classes are therefore pinned to Unicode 16, as in the tokenizers library, and
expanded to explicit ranges once on the driver, so that every executor splits text identically.
"""

import re
import sys
from dataclasses import dataclass
from itertools import accumulate, pairwise

import regex

# The standard byte-level split: contractions, letters L, digits N, other symbols, and whitespace S.
PIECE_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
CHARACTER_CLASSES = {"L": r"\p{L}+", "N": r"\p{N}+", "S": r"\s+"}
# The letters and digits added in Unicode 17 and 18, as hexadecimal code points.
POST_UNICODE_16_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1
    1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
BMP_SIZE = 0x10000
NON_BMP_PATTERN = re.compile(f"[{chr(BMP_SIZE)}-{chr(sys.maxunicode)}]")


@dataclass(frozen=True)
class PreTokenizer:
    """Splits text into pieces with a regex limited to the Basic Multilingual Plane (BMP).

    There a class test is one table lookup. Other characters get a same-class ASCII placeholder.
    """

    piece: re.Pattern
    letter: re.Pattern
    digit: re.Pattern

    def pieces(self, text: str) -> list[str]:
        """Split the text into pieces that concatenate back to the exact input."""
        bmp_text, num_replaced = NON_BMP_PATTERN.subn(self._stand_in, text)
        pieces = self.piece.findall(bmp_text)
        if not num_replaced:
            return pieces
        return [
            text[start:end]
            for start, end in pairwise(accumulate(map(len, pieces), initial=0))
        ]

    def _stand_in(self, match: re.Match) -> str:
        if self.letter.match(match[0]):
            return "a"
        return "0" if self.digit.match(match[0]) else "?"


def byte_level_pre_tokenizer() -> PreTokenizer:
    """Build the pre-tokenizer for standard byte-level vocabularies."""
    characters = [chr(code_point) for code_point in range(sys.maxunicode + 1)]
    for hex_range in POST_UNICODE_16_RANGES.split():
        bounds = [int(bound, 16) for bound in hex_range.split("-")]
        for code_point in range(bounds[0], bounds[-1] + 1):
            characters[code_point] = "?"
    unicode_16_chars = "".join(characters)
    bmp_ranges = {
        name: _format_character_ranges(pattern, unicode_16_chars[:BMP_SIZE])
        for name, pattern in CHARACTER_CLASSES.items()
    }
    letter, digit = (
        re.compile(
            f"[{_format_character_ranges(CHARACTER_CLASSES[name], unicode_16_chars)}]"
        )
        for name in "LN"
    )
    return PreTokenizer(re.compile(PIECE_PATTERN.format(**bmp_ranges)), letter, digit)


def _format_character_ranges(pattern: str, characters: str) -> str:
    """Format the runs of consecutive code points matching `pattern` as character class ranges."""
    runs = regex.findall(pattern, characters)
    return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in runs)
