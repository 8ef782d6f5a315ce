"""Dashboard worksheet views over published reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def attr(col: str):
    """The column's value when it is the same on every row of the group, else null."""
    return F.when(F.min(col) == F.max(col), F.min(col))


def report_view(
    report: DataFrame,
    dim: str,
    measures: list[str],
    attrs: list[str] | None = None,
    sort: str | None = None,
    between: tuple[float, float] | None = None,
    descending: bool = True,
) -> DataFrame:
    """Per ``dim`` value: SUM of each measure (``sum_<m>``), the record count, ATTR of each of
    ``attrs`` (``attr_<a>``), an optional range filter on the sort sum, and ``sort_position``
    by that sum, largest first unless told otherwise (ties by ``dim``). ``sort`` defaults to the
    first measure.
    """
    aggs = [F.sum(m).alias(f"sum_{m}") for m in measures] + [F.count(F.lit(1)).alias("record_count")]
    aggs += [attr(a).alias(f"attr_{a}") for a in attrs or []]
    view = report.groupBy(dim).agg(*aggs)
    key = f"sum_{sort or measures[0]}"
    if between is not None:
        view = view.filter(F.col(key).between(*between))
    order = Window.orderBy(F.desc(key) if descending else F.asc(key), F.asc(dim))
    return view.withColumn("sort_position", F.row_number().over(order).cast("long"))
