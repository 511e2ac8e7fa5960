"""Normalize text obfuscated to evade word filters: homoglyphs, leetspeak and invisible characters."""

import re
import sys
import unicodedata
from functools import cache
from itertools import chain

import numpy as np

# Cyrillic, Greek and small-capital homoglyphs, keyed by the Latin letter they resemble.
_HOMOGLYPHS = {
    "a": "аαɑᴀ",
    "b": "вьβʙ",
    "c": "сϲᴄ",
    "d": "ԁᴅ",
    "e": "еεєᴇ",
    "g": "ɡɢ",
    "h": "нһʜ",
    "i": "іιıɪ",
    "j": "јϳᴊ",
    "k": "кκᴋ",
    "l": "ӏʟ",
    "m": "мμᴍ",
    "n": "пηɴ",
    "o": "оοσᴏ",
    "p": "рρᴘ",
    "q": "ԛ",
    "r": "гʀ",
    "s": "ѕꜱ",
    "t": "тτᴛ",
    "u": "υսᴜ",
    "v": "νѵᴠ",
    "w": "ωԝᴡ",
    "x": "хχ",
    "y": "уγʏ",
    "z": "ζᴢ",
}
# Greek capitals that resemble a different Latin letter than their lowercase forms do.
_UPPERCASE_HOMOGLYPHS = {"Η": "h", "Ν": "n", "Υ": "y"}
_LEET_TRANSLATION = str.maketrans("01345789@$!|", "oieastbgasii")
_LEET_RUN_PATTERN = re.compile(r"[0-9@$!|]+")
_SYMBOL_RUN_PATTERN = re.compile(r"[@$!|]{3,}")

_SPACE, _DROPPED = ord(" "), 0
# Code points outside these ranges are ideographs or unassigned, and are left unchanged.
_FOLDED_RANGES = (range(0x20000), range(0xE0000, 0xE0200))


def fold(text: str) -> str:
    """Return the words of `text` in canonical form, with a single space before, between and after them.

    Styled letters and homoglyphs become plain lowercase letters, and invisible characters are removed.
    Leetspeak digits and symbols are decoded only when adjacent to a letter, so numbers are preserved.
    `l` is mapped to `i` because `1` and `|` can mean either. Accented letters remain distinct.
    """
    normalized = _LEET_RUN_PATTERN.sub(
        _decode_leet, f" {unicodedata.normalize('NFKC', text)} "
    )
    code_points = _build_folding_table().take(
        np.frombuffer(normalized.encode("utf-32-le", "replace"), np.uint32)
    )
    code_points = code_points[code_points != _DROPPED]
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    return " " + code_points[keep_mask].tobytes().decode("utf-32-le")


def _decode_leet(run: re.Match) -> str:
    follows_letter = run.string[run.start() - 1].isalpha()
    precedes_letter = run.string[run.end()].isalpha()
    if not (follows_letter or precedes_letter):
        return run[0]
    leet_chars = _SYMBOL_RUN_PATTERN.sub(" ", run[0])
    # Treat "!" and "|" as punctuation at a word boundary.
    leet_chars = leet_chars if follows_letter else leet_chars.lstrip("!|")
    leet_chars = leet_chars if precedes_letter else leet_chars.rstrip("!|")
    return leet_chars.translate(_LEET_TRANSLATION)


@cache
def _build_folding_table() -> np.ndarray:
    """Build a lookup table that maps each code point to its folded code point."""
    homoglyph_to_latin = {
        homoglyph: letter
        for letter, homoglyphs in _HOMOGLYPHS.items()
        for homoglyph in homoglyphs
    }
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    for code_point in chain(*_FOLDED_RANGES):
        character = chr(code_point)
        category = unicodedata.category(character)
        if category in ("Cf", "Mn", "Me"):
            table[code_point] = _DROPPED
        elif category[0] not in "LNM":
            table[code_point] = _SPACE
        elif category != "Lo":
            lowercase = _UPPERCASE_HOMOGLYPHS.get(character) or character.lower()[0]
            table[code_point] = ord(
                homoglyph_to_latin.get(lowercase, lowercase).replace("l", "i")
            )
    return table
