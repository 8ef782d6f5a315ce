"""Column expressions for helpfulness, ranks, filling and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.schemas import SPORTS_RANK_KEY

# Placeholders written into missing or empty catalogue texts.
NO_BRAND = "No Brand"
NO_TITLE = "No Title"
NO_DESCRIPTION = "No Description"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def helpful_pos(helpful: str | Column = "helpful") -> Column:
    """Helpful votes: the first element of ``helpful``, 0 if null or missing."""
    return F.coalesce(F.get(_col(helpful), 0), F.lit(0)).cast("bigint")


def helpful_total(helpful: str | Column = "helpful") -> Column:
    """Total votes: the second element of ``helpful``, 0 if null or missing."""
    return F.coalesce(F.get(_col(helpful), 1), F.lit(0)).cast("bigint")


def helpful_rate(helpful: str | Column = "helpful", digits: int | None = None) -> Column:
    """100 * helpful / total, 0.0 without votes; optionally rounded half up."""
    pos, total = helpful_pos(helpful), helpful_total(helpful)
    rate = F.when(total != 0, F.lit(100.0) * pos / total).otherwise(F.lit(0.0))
    return round_half_up(rate, digits) if digits is not None else rate


def round_half_up(c: str | Column, digits: int) -> Column:
    """Round to ``digits`` places, halves away from zero."""
    return F.round(_col(c), digits)


def sports_rank(sales_rank: str | Column = "salesRank") -> Column:
    """The rank under the sports key of ``salesRank``; null if map or key is missing."""
    return F.try_element_at(_col(sales_rank), F.lit(SPORTS_RANK_KEY))


def fill_blank(c: str | Column, default: str) -> Column:
    """Null or exactly '' becomes ``default``; nothing is trimmed."""
    c = _col(c)
    return F.when(c.isNull() | (c == ""), F.lit(default)).otherwise(c)


def missing_number(c: str | Column) -> Column:
    """True where a double is null or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def mean_key(c: str | Column) -> Column:
    """Sort key for means: compared at 6 decimals so float noise does not split ties."""
    return F.round(_col(c), 6)
