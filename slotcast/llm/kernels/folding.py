"""Text normalisation that maps obfuscated spellings of a word to one canonical form (skeleton)."""

from __future__ import annotations

import re
import unicodedata

# Cyrillic, Greek and phonetic letters, keyed by the Latin letter that they resemble.
HOMOGLYPHS = {
    "a": "АаΑαɑᴀ",
    "b": "ВвьΒβʙ",
    "c": "СсϲϹᴄ",
    "d": "ԁԀđᴅ",
    "e": "ЕеєΕεᴇ",
    "g": "ɡɢ",
    "h": "НнһΗʜ",
    "i": "ІіӀΙιıɪ",
    "j": "Јјᴊ",
    "k": "КкΚκᴋ",
    "l": "ӏłʟ",
    "m": "МмΜᴍ",
    "n": "пΝηɴ",
    "o": "ОоΟοσøᴏ",
    "p": "РрΡρᴘ",
    "q": "ԛ",
    "r": "гʀ",
    "s": "Ѕѕꜱ",
    "t": "ТтΤτᴛ",
    "u": "υμᴜ",
    "v": "ѵνᴠ",
    "w": "ԝωᴡ",
    "x": "ХхΧχ",
    "y": "УуΥγʏ",
    "z": "Ζᴢ",
}
# Leetspeak substitutions. 1 and | can mean either i or l, so both letters are normalised to i.
LEETSPEAK_TABLE = str.maketrans("01345789@$!|", "oieastbgasii")

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_LEETSPEAK_PATTERN = re.compile(r"[0-9@$!|]+")


class _SkeletonTable(dict):
    """A ``str.translate`` table that computes and caches each mapping on first lookup."""

    def __missing__(self, code_point: int) -> str:
        decomposed = unicodedata.normalize(
            "NFKD", _HOMOGLYPH_TO_LATIN.get(chr(code_point), chr(code_point))
        )
        casefolded = "".join(
            _HOMOGLYPH_TO_LATIN.get(char, char) for char in decomposed
        ).casefold()
        self[code_point] = "".join(map(_to_skeleton, casefolded))
        return self[code_point]


def _to_skeleton(character: str) -> str:
    category = unicodedata.category(character)
    if category in ("Mn", "Me", "Cf"):
        return ""
    if category[0] in "LNM" or ord(character) in LEETSPEAK_TABLE:
        return _HOMOGLYPH_TO_LATIN.get(character, character).replace("l", "i")
    return " "


_SKELETON_TABLE = _SkeletonTable()


def _decode_leetspeak(match: re.Match) -> str:
    """Decode digits and symbols next to a letter; otherwise treat them as numbers or punctuation."""
    symbols, text = match[0], match.string
    after_letter = text[match.start() - 1 : match.start()].isalpha()
    before_letter = text[match.end() : match.end() + 1].isalpha()
    if not after_letter:
        symbols = symbols.lstrip("@!|")
    if not before_letter:
        symbols = symbols.rstrip("@!|$" if symbols.endswith("$$$") else "@!|")
    return (
        symbols.translate(LEETSPEAK_TABLE) if after_letter or before_letter else symbols
    )


def normalize_words(text: str) -> list[str]:
    """Split into words, normalising case, accents, invisible characters, homoglyphs and leetspeak."""
    return _LEETSPEAK_PATTERN.sub(
        _decode_leetspeak, text.translate(_SKELETON_TABLE)
    ).split()
