"""Column expressions that normalise text lines and split them into words.

Everything here is built from Spark's own string functions (``translate``,
``replace``, ``regexp_replace``, ``split``), so it runs inside whole-stage
code generation and never calls a Python worker.

Cleaning, in order:

1. fold Latin letters that carry accents or ligatures to base ASCII letters
   (``é`` -> ``e``, ``ß`` -> ``ss``, ``ﬁ`` -> ``fi``), be the accent part of the
   letter or a combining one behind it; letters of other scripts keep theirs;
2. delete ASCII punctuation and the typographic marks « » “ ” ‘ ’ – — …;
3. lower-case;
4. trim white space of any kind from both ends.

Steps 1 and 2 share one ``translate`` pass, since folding never produces
punctuation. Letters that fold to two letters (``ß``, ``æ``, ``ﬁ``) are
spelled out after lower-casing, which maps each capital form (``Æ``, ``ẞ``)
onto its small form, so only the small forms need a ``replace`` pass; the
result is the same as spelling them out first. These passes, and the one for
combining accents, are skipped for text that is plain ASCII by then, as most
lines of any Latin script are.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character for which Python's ``str.isspace`` is true, as a regex class
# usable by both Java regular expressions and RE2.
WHITESPACE_CODEPOINTS = [
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
    0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008, 0x2009,
    0x200A, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
]
WHITESPACE_CHARS = "".join(chr(c) for c in WHITESPACE_CODEPOINTS)
WHITESPACE_CLASS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# ASCII punctuation (Python's ``string.punctuation``), then the typographic
# marks deleted with it: « » “ ” ‘ ’ – — …
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
TYPOGRAPHIC_PUNCTUATION = "«»“”‘’–—…"
PUNCTUATION_CLASS = (
    r"[\x{21}-\x{2F}\x{3A}-\x{40}\x{5B}-\x{60}\x{7B}-\x{7E}"
    r"\x{AB}\x{BB}\x{201C}\x{201D}\x{2018}\x{2019}\x{2013}\x{2014}\x{2026}]"
)

# Latin letters that Unicode does not decompose, with their ASCII spelling.
LATIN_SPECIAL_LETTERS = {
    "ß": "ss", "ẞ": "SS", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE",
    "ø": "o", "Ø": "O", "đ": "d", "Đ": "D", "ð": "d", "Ð": "D",
    "ł": "l", "Ł": "L", "þ": "th", "Þ": "TH", "ı": "i", "ħ": "h", "Ħ": "H",
    "ŧ": "t", "Ŧ": "T", "ŋ": "ng", "Ŋ": "NG", "ŀ": "l", "Ŀ": "L", "ŉ": "n",
    "\u212a": "K", "\u212b": "A",     # the signs of kelvin and angstrom, which lower-casing turns into letters
}

# Blocks scanned for decomposable Latin letters and ligatures.
_LATIN_BLOCKS = [(0x00C0, 0x024F), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F),
                 (0xA720, 0xA7FF), (0xFB00, 0xFB06)]
# Combining diacritical marks, accents written as separate code points, behind a Latin letter.
_ACCENTED = r"([A-Za-z])[\x{300}-\x{36F}]+"
# The white space of ASCII, for text known to hold no other.
_ASCII_WHITESPACE = "".join(chr(c) for c in WHITESPACE_CODEPOINTS if c < 128)
_ASCII_WHITESPACE_CLASS = r"[\x09-\x0D\x1C-\x20]"


def _ascii_spelling(ch: str) -> str | None:
    """ASCII letters a Latin letter folds to, by its compatibility decomposition."""
    if ch in LATIN_SPECIAL_LETTERS:
        return LATIN_SPECIAL_LETTERS[ch]
    try:
        name = unicodedata.name(ch)
    except ValueError:
        return None
    if not name.startswith("LATIN"):
        return None
    base = [c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c)]
    if base and all(c.isascii() and c.isalpha() for c in base):
        return "".join(base)
    return None


def _build_fold_table() -> tuple[dict[str, str], dict[str, str]]:
    single, multi = {}, {}
    for lo, hi in _LATIN_BLOCKS:
        for code in range(lo, hi + 1):
            ch = chr(code)
            spelled = _ascii_spelling(ch)
            if spelled is None or spelled == ch:
                continue
            (single if len(spelled) == 1 else multi)[ch] = spelled
    for ch, spelled in LATIN_SPECIAL_LETTERS.items():
        (single if len(spelled) == 1 else multi)[ch] = spelled
    return single, multi


FOLD_SINGLE, FOLD_MULTI = _build_fold_table()
# The small forms of the multi-letter folds, spelled in small letters.
FOLD_MULTI_SMALL = {ch: spelled.lower() for ch, spelled in FOLD_MULTI.items() if ch.lower() == ch}

# ``translate`` arguments: each source letter maps to the letter at the same
# position; characters past the end of the target (punctuation) are deleted.
TRANSLATE_FROM = "".join(FOLD_SINGLE) + ASCII_PUNCTUATION + TYPOGRAPHIC_PUNCTUATION
TRANSLATE_TO = "".join(FOLD_SINGLE.values())


def _spell_out(col: Column, table: dict[str, str]) -> Column:
    return reduce(lambda c, kv: F.replace(c, F.lit(kv[0]), F.lit(kv[1])), sorted(table.items()), col)


def _drop_accents(col: Column) -> Column:
    """Delete combining accents behind Latin letters; й stays й."""
    return F.regexp_replace(col, _ACCENTED, "$1")


def ascii_fold(col: Column) -> Column:
    """Fold accented Latin letters and ligatures to base ASCII letters only."""
    return _drop_accents(F.translate(_spell_out(col, FOLD_MULTI), "".join(FOLD_SINGLE), TRANSLATE_TO))


def _by_alphabet(col: Column, plain: Callable[[Column], Column], other: Callable[[Column], Column]) -> Column:
    """``plain`` for text that is pure ASCII, else ``other``; ``col`` itself is worked out once."""
    return F.get(F.transform(F.array(col), lambda text: F.when(
        F.octet_length(text) == F.length(text), plain(text)).otherwise(other(text))), 0)


def strip_punctuation(col: Column) -> Column:
    """Delete ASCII punctuation and « » “ ” ‘ ’ – — …; ``disse-lhe`` -> ``disselhe``."""
    return F.regexp_replace(col, PUNCTUATION_CLASS, "")


def strip_space(col: Column) -> Column:
    """Trim white space of any kind (tabs, carriage returns, no-break spaces) at both ends."""
    return F.trim(col, F.lit(WHITESPACE_CHARS))


def clean_text(col: Column | str) -> Column:
    """Fold, delete punctuation, lower-case and trim a line of text."""
    c = F.col(col) if isinstance(col, str) else col
    return _by_alphabet(F.lower(F.translate(c, TRANSLATE_FROM, TRANSLATE_TO)),
                        lambda small: F.trim(small, F.lit(_ASCII_WHITESPACE)),
                        lambda small: strip_space(_drop_accents(_spell_out(small, FOLD_MULTI_SMALL))))


def tokenize(col: Column | str, mode: str = "whitespace") -> Column:
    """Split text into an array of words.

    ``"whitespace"`` splits at runs of any white space and yields no empty
    words; ``"space"`` splits at every single U+0020 and keeps empty pieces,
    so an empty line gives one empty word.
    """
    c = F.col(col) if isinstance(col, str) else col
    if mode == "whitespace":
        return F.array_remove(_by_alphabet(c, lambda text: F.split(text, _ASCII_WHITESPACE_CLASS + "+"),
                                           lambda text: F.split(text, WHITESPACE_CLASS + "+")), "")
    if mode == "space":
        return F.split(c, " ", -1)
    raise ValueError(f"unknown tokenize mode {mode!r}")


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def clean_text_sql(arg: str) -> str:
    """The cleaning of :func:`clean_text` as Spark SQL expression text over ``arg``."""
    expr = "small"
    for src, dst in sorted(FOLD_MULTI_SMALL.items()):
        expr = f"replace({expr}, {_sql_literal(src)}, {_sql_literal(dst)})"
    expr = f"regexp_replace({expr}, {_sql_literal(_ACCENTED)}, '$1')"
    return (f"get(transform(array(lower(translate({arg}, {_sql_literal(TRANSLATE_FROM)}, {_sql_literal(TRANSLATE_TO)}))), "
            f"small -> CASE WHEN octet_length(small) = length(small) THEN trim(BOTH {_sql_literal(_ASCII_WHITESPACE)} FROM small) "
            f"ELSE trim(BOTH {_sql_literal(WHITESPACE_CHARS)} FROM {expr}) END), 0)")


def clean_text_duckdb(arg: str) -> str:
    """The same cleaning written for DuckDB, used by reference SQL in tests."""
    def lit(text: str) -> str:
        return "'" + text.replace("'", "''") + "'"
    expr = arg
    for src, dst in sorted(FOLD_MULTI.items()):
        expr = f"replace({expr}, {lit(src)}, {lit(dst)})"
    expr = f"translate({expr}, {lit(TRANSLATE_FROM)}, {lit(TRANSLATE_TO)})"
    ws = WHITESPACE_CLASS
    expr = f"regexp_replace({expr}, '{_ACCENTED}', '\\1', 'g')"
    return f"regexp_replace(lower({expr}), '^{ws}+|{ws}+$', '', 'g')"
