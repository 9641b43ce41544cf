"""Multi-value annotation text: ``'|'``-joined tokens and missing-value tokens."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens of the drug annotation file that stand for a missing value.
MISSING_TOKENS = ("", "NA")


def is_missing(text: str | Column) -> Column:
    """True when the text is null, empty or exactly ``'NA'``."""
    col = F.col(text) if isinstance(text, str) else text
    return col.isNull() | col.isin(*MISSING_TOKENS)


def missing_to_null(text: str | Column) -> Column:
    col = F.col(text) if isinstance(text, str) else text
    return F.when(~is_missing(col), col)


def split_bar(text: str | Column) -> Column:
    """Split on ``'|'``; tokens are not trimmed and empty tokens are kept."""
    col = F.col(text) if isinstance(text, str) else text
    return F.split(col, r"\|", -1)


def target_tokens(text: str | Column) -> Column:
    """Tokens of a drug target; a missing target gives the one token ``'nan'``."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(is_missing(col), F.array(F.lit("nan"))).otherwise(split_bar(col))


def first_element_has_token(arr: str | Column, values: Iterable[str]) -> Column:
    """True when element 0 of ``arr``, split on ``'|'``, has a token in ``values``.

    Later elements are never searched; an empty array, a null element 0 or
    an empty list give false.
    """
    col = F.col(arr) if isinstance(arr, str) else arr
    wanted = [v for v in values if isinstance(v, str)]
    if not wanted:
        return F.lit(False)
    first = F.get(col, 0)
    return F.coalesce(F.arrays_overlap(split_bar(first), F.array(*[F.lit(v) for v in wanted])), F.lit(False))
