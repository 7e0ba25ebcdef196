"""Array expressions for leaderboards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ranked_arrays(entries: Column, n: int, name_field: str = "name",
                  count_field: str = "count") -> tuple[Column, Column]:
    """Sort an array of (name, count) structs by count descending, then name
    ascending with null last, keep the first ``n`` and split it into aligned
    name and count lists."""
    if n < 1:
        raise ValueError("n must be at least 1")
    ordered = F.array_sort(
        entries,
        lambda a, b: F.when(a[count_field] > b[count_field], -1)
        .when(a[count_field] < b[count_field], 1)
        .when(a[name_field].isNull() & b[name_field].isNull(), 0)
        .when(a[name_field].isNull(), 1)
        .when(b[name_field].isNull(), -1)
        .when(a[name_field] < b[name_field], -1)
        .when(a[name_field] > b[name_field], 1)
        .otherwise(0))
    top = F.slice(ordered, 1, n)
    names = F.transform(top, lambda e: e[name_field])
    counts = F.transform(top, lambda e: e[count_field].cast("int"))
    return names, counts


def rounded_ratio(c: Column, divisor: float, scale: int = 2) -> Column:
    """Divide and round half up to ``scale`` decimals."""
    return F.round(c / F.lit(divisor), scale)
