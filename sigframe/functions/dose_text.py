"""Parsing of dose and time text such as ``"10 um"`` or ``"24 h"``.

The text is split on runs of white space; the first token is the number and
the second the unit, further tokens are ignored. The exact text ``'-666'`` is
the source's "no value" sentinel and gives ``(-666.0, '-666')``. A text fails
when it is null, has fewer than two tokens, or its first token is not a number.

Accepted numbers: decimal or exponent notation with an optional sign and
single underscores between digits (``1_000``), or ``nan``, ``inf`` and
``infinity`` in any case. Digits may be any Unicode decimal digits (``٣``,
``３``), read as their values, as Python's ``float`` reads them. Spark's own
string-to-double cast is laxer (it takes ``1d`` as 1.0), so tokens are
validated by a pattern before the cast.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from sigframe.schema import SENTINEL, SENTINEL_NUM

# White space that separates tokens: the Unicode White_Space characters
# (tab, line feed, vertical tab, form feed, carriage return, space, U+0085,
# no-break space U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F,
# U+205F, U+3000) plus the separators U+001C..U+001F.
WHITE_SPACE = r"(?U)[\s\x{1C}-\x{1F}]+"

# A number token: digit groups may be joined by single underscores.
_DIGITS = r"[0-9](?:_?[0-9])*"
NUMBER_PATTERN = (
    r"^[+-]?(?:"
    rf"(?:(?:{_DIGITS})?\.{_DIGITS}|{_DIGITS}\.?)(?:[eE][+-]?{_DIGITS})?"
    r"|(?i:nan|inf|infinity)"
    r")$"
)


@lru_cache(maxsize=1)
def decimal_digits() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and, in the same order, its ASCII digit.

    Built from the Unicode tables of the running Python, so the set is the
    one its ``float`` accepts.
    """
    digits = [chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Nd"]
    return "".join(digits), "".join(str(unicodedata.decimal(d)) for d in digits)


def ascii_digits(token: Column) -> Column:
    """``token`` with every Unicode decimal digit replaced by its ASCII digit."""
    source, target = decimal_digits()
    return F.translate(token, source, target)


def tokens(text: str | Column) -> Column:
    """Non-empty white-space separated tokens of ``text`` (null for null)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(col, WHITE_SPACE), lambda t: F.length(t) > 0)


def number_value(token: Column) -> Column:
    """Double value of a validated number token; null when it does not parse."""
    token = ascii_digits(token)
    clean = F.regexp_replace(token, "_", "")
    lowered = F.lower(clean)
    special = (
        F.when(lowered.isin("nan", "+nan", "-nan"), F.lit(float("nan")))
        .when(lowered.isin("inf", "+inf", "infinity", "+infinity"), F.lit(float("inf")))
        .when(lowered.isin("-inf", "-infinity"), F.lit(float("-inf")))
    )
    return F.when(token.rlike(NUMBER_PATTERN), F.coalesce(special, clean.try_cast("double")))


def parse_value_unit(text: str | Column, sentinel: str | None = SENTINEL) -> Column:
    """Struct ``(value DOUBLE, unit STRING, ok BOOLEAN)`` for a dose/time text.

    ``sentinel=None`` drops the special case: the text ``'-666'`` is then
    one token and fails like any other text without a unit.
    """
    col = F.col(text) if isinstance(text, str) else text
    toks = tokens(col)
    first = F.get(toks, 0)
    second = F.get(toks, 1)
    value = number_value(first)
    is_sentinel = (col == F.lit(sentinel)) if sentinel is not None else F.lit(False)
    ok = F.when(col.isNull(), False).when(is_sentinel, True).otherwise((F.size(toks) >= 2) & value.isNotNull())
    return F.struct(
        F.when(is_sentinel, F.lit(SENTINEL_NUM)).when(ok, value).alias("value"),
        F.when(is_sentinel, F.lit(sentinel)).when(ok, second).alias("unit"),
        F.coalesce(ok, F.lit(False)).alias("ok"),
    )
