"""Transliteration of non-Latin scripts to ASCII letters, before the usual cleaning.

Greek and Cyrillic letters map letter by letter (accents are dropped first
by canonical decomposition); Hangul syllables are romanised by the Revised
Romanization of Korean, built from the syllable's initial, vowel and final
jamo. Latin letters are left to the cleaning's own folding. Ideographs have
no letter-level transliteration and pass through unchanged.

The mapping runs as an Arrow-batched pandas UDF: ``str.translate`` with a
prebuilt table, one small helper per batch.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's helpers to Python workers by value, so executors need
# not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Greek lower-case letters in alphabetical order, with their Latin spelling.
GREEK = {
    "α": "a", "β": "v", "γ": "g", "δ": "d", "ε": "e", "ζ": "z", "η": "i", "θ": "th",
    "ι": "i", "κ": "k", "λ": "l", "μ": "m", "ν": "n", "ξ": "x", "ο": "o", "π": "p",
    "ρ": "r", "σ": "s", "ς": "s", "τ": "t", "υ": "y", "φ": "f", "χ": "ch", "ψ": "ps",
    "ω": "o",
}

# Cyrillic lower-case letters in alphabetical order (Russian, then Ukrainian
# and Belarusian additions), with their Latin spelling.
CYRILLIC = {
    "а": "a", "б": "b", "в": "v", "г": "g", "д": "d", "е": "e", "ё": "e", "ж": "zh",
    "з": "z", "и": "i", "й": "i", "к": "k", "л": "l", "м": "m", "н": "n", "о": "o",
    "п": "p", "р": "r", "с": "s", "т": "t", "у": "u", "ф": "f", "х": "kh", "ц": "ts",
    "ч": "ch", "ш": "sh", "щ": "shch", "ъ": "", "ы": "y", "ь": "", "э": "e", "ю": "iu",
    "я": "ia", "і": "i", "ї": "i", "є": "ie", "ґ": "g", "ў": "u",
}

# Revised Romanization of Korean: initial consonants, vowels and final
# consonants in Unicode jamo order.
HANGUL_INITIALS = ["g", "kk", "n", "d", "tt", "r", "m", "b", "pp", "s", "ss", "", "j",
                   "jj", "ch", "k", "t", "p", "h"]
HANGUL_VOWELS = ["a", "ae", "ya", "yae", "eo", "e", "yeo", "ye", "o", "wa", "wae", "oe",
                 "yo", "u", "wo", "we", "wi", "yu", "eu", "ui", "i"]
HANGUL_FINALS = ["", "k", "k", "k", "n", "n", "n", "t", "l", "k", "m", "l", "l", "l", "p",
                 "l", "m", "p", "p", "t", "t", "ng", "t", "t", "k", "t", "p", "t"]
_HANGUL_FIRST = 0xAC00


def _script_table() -> dict[int, str]:
    table: dict[int, str] = {}
    for letters in (GREEK, CYRILLIC):
        for lower, latin in letters.items():
            table[ord(lower)] = latin
            upper = lower.upper()
            if len(upper) == 1 and upper != lower:
                table[ord(upper)] = latin.capitalize()
    for block in ((0x0370, 0x03FF), (0x1F00, 0x1FFF)):
        for code in range(*block):
            base = unicodedata.normalize("NFD", chr(code))[:1]
            if code not in table and base and ord(base) in table:
                table[code] = table[ord(base)]
    for index, (lead, vowel, tail) in enumerate(
            (a, b, c) for a in HANGUL_INITIALS for b in HANGUL_VOWELS for c in HANGUL_FINALS):
        table[_HANGUL_FIRST + index] = lead + vowel + tail
    return table


SCRIPT_TABLE = _script_table()


@F.pandas_udf(T.StringType())
def _transliterate(lines: pd.Series) -> pd.Series:
    return lines.map(lambda s: s.translate(SCRIPT_TABLE) if isinstance(s, str) else s)


def transliterate(col: Column) -> Column:
    """Greek, Cyrillic and Hangul written in Latin letters; other text unchanged."""
    return _transliterate(col)
