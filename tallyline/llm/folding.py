"""Normalize obfuscated spellings, such as homoglyphs and leetspeak, that evade word list matching."""

import re
import unicodedata

# Maps each Latin letter to its Cyrillic, Greek and phonetic homoglyphs.
_HOMOGLYPHS = {
    "a": "АаΑαɑ",
    "b": "ВвΒβ",
    "c": "Сс",
    "d": "Ԁԁ",
    "e": "ЕеΕε",
    "g": "ɡ",
    "h": "НнҺһΗ",
    "i": "ІіΙιı",
    "j": "Јј",
    "k": "КкΚκ",
    "l": "Ӏӏ",
    "m": "МмΜ",
    "n": "ПпΝη",
    "o": "ОоΟο",
    "p": "РрΡρ",
    "q": "Ԛԛ",
    "r": "Гг",
    "s": "Ѕѕ",
    "t": "ТтΤτ",
    "u": "υμ",
    "v": "ν",
    "w": "Ԝԝω",
    "x": "ХхΧχ",
    "y": "УуΥγ",
    "z": "Ζ",
}
# Maps leetspeak digits and symbols to letters. 1 can mean either i or l, so both normalize to i.
_LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "@": "a",
    "l": "i",
}

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}
_ASCII_FOLD_TABLE = bytes(
    (
        ord(
            _LEET_SUBSTITUTIONS.get(
                chr(byte), chr(byte) if chr(byte).isalnum() else " "
            )
        )
        if byte < 128
        else byte
    )
    for byte in range(256)
)
_UNCOMMON_CHAR_PATTERN = re.compile("[^\x00-\x7fÀ-ÖØ-öø-ÿ]")
# Matches standalone numbers and symbols used as ordinary punctuation. All branches share the first consumed
# character and check it with a lookbehind.
_NON_LEET_PATTERN = re.compile(
    r"[0-9!$@](?:(?<=[0-9])(?<!\w.)[0-9]*(?!\w)|(?<=\$)\${2,}|(?<=[!@])(?:[!@]+|(?<!\w.)|(?!\w)))"
)


def fold_text(text: str) -> str:
    """Normalize text to lowercase words separated by single spaces, with a leading and a trailing space.

    Compatibility forms, homoglyphs, and digits and symbols inside words are mapped to Latin letters.
    Invisible characters and leftover combining marks are removed. Accents are preserved because they
    distinguish real words.
    """
    if not text.isascii():
        text = _UNCOMMON_CHAR_PATTERN.sub(_plain, unicodedata.normalize("NFKC", text))
    words = (
        _NON_LEET_PATTERN.sub(" ", text.lower())
        .encode()
        .translate(_ASCII_FOLD_TABLE)
        .split()
    )
    return b" ".join([b"", *words, b""]).decode()


def _plain(match: re.Match) -> str:
    character = match[0]
    if character.isalnum():
        return _HOMOGLYPH_TO_LATIN.get(character, character)
    return "" if unicodedata.category(character) in ("Cf", "Mc", "Me", "Mn") else " "
