"""Text expressions: missing-value spellings, id lists, units and address parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Spellings of a missing value in the raw exports, compared lower-cased and trimmed.
MISSING_SPELLINGS = ("", "null")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str, spellings: tuple[str, ...] = MISSING_SPELLINGS) -> Column:
    """True when ``c`` is NULL or one of the missing spellings (any case, outer spaces)."""
    c = _col(c)
    return c.isNull() | F.lower(F.trim(c)).isin(*spellings)


def null_if_missing(c: Column | str, spellings: tuple[str, ...] = MISSING_SPELLINGS) -> Column:
    """``c`` unchanged, or NULL when it is a missing spelling."""
    c = _col(c)
    return F.when(~is_missing(c, spellings), c)


def id_list(c: Column | str) -> Column:
    """Integer ids of a comma list such as ``'1, 5'``, in list order, repeats kept.

    Each part is trimmed; parts that are not whole numbers are dropped. A NULL list
    gives NULL.
    """
    parts = F.transform(F.split(_col(c), ","), lambda p: F.trim(p))
    whole = F.filter(parts, lambda p: p.rlike(r"^[0-9]+\z"))
    ids = F.transform(whole, lambda p: p.try_cast("int"))
    return F.filter(ids, lambda i: i.isNotNull())


def strip_distance_unit(c: Column | str) -> Column:
    """Number left after removing a trailing 'km' (any case) and spaces; NULL if not numeric."""
    stripped = F.trim(F.regexp_replace(_col(c), r"(?i)\s*km\s*$", ""))
    return F.when(stripped.rlike(r"^[0-9]+(\.[0-9]+)?\z"), stripped.try_cast("double"))


def leading_minutes(c: Column | str) -> Column:
    """Whole minutes of a duration such as ``'23 minute'`` or ``'19mins'``; NULL otherwise."""
    pattern = r"^\s*([0-9]+)\s*(?i:min|mins|minute|minutes)?\s*$"
    digits = F.regexp_extract(_col(c), pattern, 1)
    return F.when(digits != "", digits.try_cast("int"))


def part_from_right(c: Column | str, delimiter_regex: str, n: int, max_parts: int | None = None) -> Column:
    """The ``n``-th part counted from the right after splitting on ``delimiter_regex``.

    NULL when the part does not exist, or when the text has more than ``max_parts`` parts.
    """
    parts = F.split(_col(c), delimiter_regex)
    part = F.when(F.size(parts) >= n, F.element_at(parts, -n))
    if max_parts is not None:
        part = F.when(F.size(parts) <= max_parts, part)
    return part


def before_first(c: Column | str, delimiter: str) -> Column:
    """Text before the first ``delimiter``; the whole text when it has none."""
    return F.split(_col(c), _regex_literal(delimiter), 2).getItem(0)


def after_first(c: Column | str, delimiter: str) -> Column:
    """Text after the first ``delimiter``; NULL when it has none."""
    parts = F.split(_col(c), _regex_literal(delimiter), 2)
    return F.when(F.size(parts) == 2, parts.getItem(1))


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in text)
