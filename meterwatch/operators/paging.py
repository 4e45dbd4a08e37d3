"""Pages of an ordered frame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def page_bounds(page: int, size: int, max_size: int = 500) -> tuple[int, int]:
    """(offset, size): page at least 1, size clamped to 1..max_size."""
    page = max(int(page), 1)
    size = min(max(int(size), 1), max_size)
    return (page - 1) * size, size


def total_pages(total: int, size: int) -> int:
    """ceil(total / size), at least 1."""
    return max(1, -(-int(total) // max(int(size), 1)))


def paginate(df: DataFrame, order: Sequence[Column], page: int, size: int, max_size: int = 500) -> DataFrame:
    """Rows of one page in a total order. Spark keeps only offset + size rows per
    task (TakeOrderedAndProject), so no global sort of the frame is needed. The
    order should end in a unique key so pages neither overlap nor skip rows."""
    offset, n = page_bounds(page, size, max_size)
    return df.orderBy(*order).offset(offset).limit(n)


def after_key(order: Sequence[tuple[str, bool]], last: Mapping[str, object]) -> Column:
    """Rows that come after the row `last` in an order of (column, descending) pairs.

    With it a page costs the same however deep it lies: each task keeps one page of rows,
    where an offset makes it keep all pages before as well. NULLs come first in ascending
    and last in descending columns, as in Spark's own order."""
    after, equal = F.lit(False), F.lit(True)
    for name, descending in order:
        column, value = F.col(name), last[name]
        if value is None:
            beyond = F.lit(False) if descending else column.isNotNull()
        elif descending:
            beyond = (column < F.lit(value)) | column.isNull()
        else:
            beyond = column > F.lit(value)
        after = after | (equal & F.coalesce(beyond, F.lit(False)))
        equal = equal & column.eqNullSafe(F.lit(value))
    return after


def maps_link(lat: Column | str, lon: Column | str, address: Column | str, idpel: Column | str) -> Column:
    """A map URL from the coordinates, else from the url-encoded address and id."""
    la = F.col(lat) if isinstance(lat, str) else lat
    lo = F.col(lon) if isinstance(lon, str) else lon
    by_point = F.format_string("https://www.google.com/maps?q=%s,%s", la.cast("string"), lo.cast("string"))
    query = F.url_encode(F.concat_ws(" ", F.col(address) if isinstance(address, str) else address,
                                     F.col(idpel) if isinstance(idpel, str) else idpel))
    by_text = F.concat(F.lit("https://www.google.com/maps/search/?api=1&query="), query)
    return F.when(la.isNotNull() & lo.isNotNull(), by_point).otherwise(by_text)
