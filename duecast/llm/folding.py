"""Normalise obfuscated spellings, such as ``1d10t`` or Cyrillic homoglyphs, to a canonical form."""

import re
import string
import unicodedata

import regex

# Lower-cased Cyrillic, Greek and small-capital letters that resemble a Latin letter in either case.
HOMOGLYPHS = {
    "a": "аαɑᴀ",
    "b": "вβʙ",
    "c": "сᴄ",
    "d": "ԁᴅ",
    "e": "еεᴇ",
    "g": "ɡɢ",
    "h": "һнʜ",
    "i": "іιıɪ",
    "j": "јϳ",
    "k": "кκᴋ",
    "l": "ӏʟ",
    "m": "мμᴍ",
    "n": "ηɴ",
    "o": "оοᴏ",
    "p": "рρᴘ",
    "q": "ԛ",
    "r": "гʀ",
    "s": "ѕꜱ",
    "t": "тτᴛ",
    "u": "υᴜ",
    "v": "νᴠ",
    "w": "ԝωᴡ",
    "x": "хχ",
    "y": "уγʏ",
    "z": "ζᴢ",
}
# Leetspeak digits and symbols. A 1 may be an i or an l, so both letters are normalised to i.
SUBSTITUTIONS = {
    "o": "0",
    "i": "1l",
    "e": "3",
    "a": "4@",
    "s": "5$",
    "t": "7",
    "b": "8",
    "g": "9",
}

_HOMOGLYPH_TABLE = {
    ord(glyph): letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_SYMBOL_TO_LETTER = {
    char: letter for letter, chars in SUBSTITUTIONS.items() for char in chars
}
_WORD_BYTES = (string.ascii_lowercase + string.digits + "@$").encode() + bytes(
    range(128, 256)
)
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
)
_SUBSTITUTION_TABLE = bytes.maketrans(
    "".join(_SYMBOL_TO_LETTER).encode(), "".join(_SYMBOL_TO_LETTER.values()).encode()
)
_BEYOND_LATIN_1_LETTERS = re.compile(r"[^\x00-\x7fß-öø-ÿ]+")
_INVISIBLE = regex.compile(r"[\p{Cf}\u0300-\u036f]")
_NON_WORD_CHAR = regex.compile(r"[^\p{L}\p{M}\p{N}]")
_NUMBER = re.compile(rb" [0-9@$]++(?= )")


def normalize_words(text: str) -> list[bytes]:
    """Split the text into lower-cased, deobfuscated words encoded as UTF-8.

    Full-width and styled letters are normalised, and invisible characters and leftover combining
    accents are removed. Accented letters are preserved because they distinguish words. Every number
    becomes ``#``, so 455 is not read as leetspeak.
    """
    lowered = unicodedata.normalize("NFKC", text).lower()
    if not lowered.isascii():
        lowered = _BEYOND_LATIN_1_LETTERS.sub(_normalize_unicode_match, lowered)
    space_delimited = f" {lowered} ".encode().translate(_PUNCTUATION_TO_SPACE)
    return _NUMBER.sub(b" #", space_delimited).translate(_SUBSTITUTION_TABLE).split()


def fold(text: str) -> str:
    """Return the normalised words joined by single spaces."""
    return b" ".join(normalize_words(text)).decode()


def _normalize_unicode_match(run: re.Match) -> str:
    return _NON_WORD_CHAR.sub(" ", _INVISIBLE.sub("", run[0])).translate(
        _HOMOGLYPH_TABLE
    )
