"""Sort order specifications shared by top-k selection, pagination and tie-breaking."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col


class SortKey(NamedTuple):
    """A sort column and its direction. Nulls sort last by default."""

    name: str
    descending: bool = False
    nulls_first: bool = False

    def column(self) -> Column:
        """Return the sort expression to pass to ``orderBy``."""
        column = col(self.name)
        if self.descending:
            return (
                column.desc_nulls_first()
                if self.nulls_first
                else column.desc_nulls_last()
            )
        return column.asc_nulls_first() if self.nulls_first else column.asc_nulls_last()


# A plain column name sorts in ascending order.
Order = Sequence[str | SortKey]


def descending(name: str, *, nulls_first: bool = False) -> SortKey:
    """Return a descending sort key for the column ``name``."""
    return SortKey(name, descending=True, nulls_first=nulls_first)


def to_sort_keys(order: Order) -> list[SortKey]:
    """Convert ``order`` to sort keys, treating plain column names as ascending."""
    return [SortKey(key) if isinstance(key, str) else key for key in order]


def to_sort_columns(order: Order) -> list[Column]:
    """Convert ``order`` to sort expressions for ``orderBy``."""
    return [key.column() for key in to_sort_keys(order)]
