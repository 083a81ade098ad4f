"""Text rules as native Spark expressions.

The cleaning rules were written against Python string methods, so this module
rebuilds ``str.strip``, ``str.title`` and ASCII folding out of Catalyst
expressions. They stay inside whole-stage code generation (or interpreted
higher-order functions) and never call Python per row.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that the crawlers and cleaners wrote for "missing".
MISSING_SPELLINGS = ("", "None", "NULL", "empty")


def _char_ranges(chars: list[str]) -> str:
    """Compact a sorted list of characters into a Java regex character class body."""
    out, i = [], 0
    cps = sorted(ord(c) for c in chars)
    while i < len(cps):
        j = i
        while j + 1 < len(cps) and cps[j + 1] == cps[j] + 1:
            j += 1
        a, b = cps[i], cps[j]
        out.append(f"\\x{{{a:x}}}" if a == b else f"\\x{{{a:x}}}-\\x{{{b:x}}}")
        i = j + 1
    return "".join(out)


# Python's notion of white space (str.isspace), derived from the running interpreter.
_PY_SPACE = _char_ranges([chr(c) for c in range(0x3100) if chr(c).isspace()])
SPACE_CLASS = f"[{_PY_SPACE}]"


def py_strip(col: Column) -> Column:
    """``str.strip()``: remove Python white space at both ends."""
    return F.regexp_replace(col, f"^{SPACE_CLASS}+|{SPACE_CLASS}+$", "")


def collapse_spaces(col: Column) -> Column:
    """Runs of Python white space become one space."""
    return F.regexp_replace(col, f"{SPACE_CLASS}+", " ")


def py_title(col: Column) -> Column:
    """``str.title()``: a letter after a non-letter is upper-cased, other letters lower-cased."""
    runs = F.regexp_extract_all(col, F.lit(r"(\p{L}+|\P{L}+)"), F.lit(1))
    return F.array_join(
        F.transform(runs, lambda w: F.concat(F.upper(F.substring(w, 1, 1)),
                                             F.lower(F.substring(w, 2, 1 << 30)))),
        "",
    )


# Characters that Unicode decomposition does not fold to ASCII, mapped by hand.
_SPECIAL_FOLDS = [("œ", "oe"), ("Œ", "OE"), ("æ", "ae"), ("Æ", "AE"), ("ß", "ss"),
                  ("ø", "o"), ("Ø", "O"), ("‘", "'"), ("’", "'"), ("“", '"'), ("”", '"')]


def _fold_table() -> tuple[str, str]:
    """Latin letters with diacritics and their base letters, from NFKD decomposition."""
    src, dst = [], []
    for cp in list(range(0xC0, 0x250)) + list(range(0x1E00, 0x1F00)):
        ch = chr(cp)
        base = "".join(c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c))
        if len(base) == 1 and base.isascii() and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


FOLD_FROM, FOLD_TO = _fold_table()
# Combining accents come last and have no counterpart, so that ``translate`` deletes them.
FOLD_FROM += "".join(map(chr, range(0x300, 0x370)))


def ascii_fold(col: Column) -> Column:
    """Drop accents (é → e) and spell out ligatures (œ → oe, ß → ss, ø → o)."""
    out = F.translate(col, FOLD_FROM, FOLD_TO)
    for a, b in _SPECIAL_FOLDS:
        out = F.replace(out, F.lit(a), F.lit(b))
    return out


def normalize_term(col: Column) -> Column:
    """Dictionary-lookup form of a grape spelling.

    Lower case, ``_`` and ``-`` become spaces, ``.`` is dropped, then folded to
    ASCII. Surrounding white space is kept on purpose: lookups compare it.
    """
    return ascii_fold(F.replace(F.translate(F.lower(col), "_-", "  "), F.lit("."), F.lit("")))


def name_key(col: Column) -> Column:
    """Comparison key of a winery or product name: lower case, ASCII, single spaces, stripped."""
    return py_strip(collapse_spaces(ascii_fold(F.lower(col))))


def slug(col: Column) -> Column:
    """Dictionary code of a grape name: lower case, ASCII, spaces as ``_`` (hyphens stay)."""
    return F.replace(ascii_fold(F.lower(col)), F.lit(" "), F.lit("_"))


def null_if_missing(col: Column, spellings=MISSING_SPELLINGS) -> Column:
    """Exact missing-value spellings become a real NULL; everything else passes."""
    return F.when(col.isin(list(spellings)), F.lit(None).cast("string")).otherwise(col)


def all_digits(col: Column) -> Column:
    """True when the text is one or more decimal digits and nothing else."""
    return F.coalesce(col.rlike(r"^[0-9]+\z"), F.lit(False))


def py_float_text(col: Column) -> Column:
    """A double printed the way Python prints a float: without an exponent below 1e16."""
    text = col.cast("string")
    plain = F.regexp_replace(text.cast("decimal(38,10)").cast("string"), "(?<!\\.)0+$", "")
    return F.when((F.abs(col) >= 1e7) & (F.abs(col) < 1e16), plain).otherwise(text)


def number_text(col: Column) -> Column:
    """A percentage printed without a trailing ``.0`` (35.0 → '35', 7.5 → '7.5')."""
    return F.when(col == F.floor(col), F.floor(col).cast("long").cast("string")).otherwise(col.cast("string"))
