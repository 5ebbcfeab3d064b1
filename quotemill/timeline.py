"""Define how a table's rows are partitioned and ordered into time series."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType

from quotemill.functions.sql import quote_all
from quotemill.schema import DATE_HEADER
from quotemill.session import sorting_parallelism

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def trailing_frame(window_size: int) -> str:
    """Return a window frame covering the current row and up to ``window_size - 1`` preceding rows."""
    return f"ROWS BETWEEN {window_size - 1} PRECEDING AND CURRENT ROW"


@dataclass(frozen=True)
class Timeline:
    """A window specification: ``keys`` identify a series, within which ``order`` is unique and ascending.

    A series ordered only by date has at most one row per day, about 36,500 per century, so it fits in one
    task regardless of table size. Any other series is unbounded and must first be split by
    ``operators.long_series``, which marks the resulting blocks as ``bounded``.

    ``dealt_by`` is an optional prefix of ``keys`` to repartition by. Series that share it go to the same task.
    """

    keys: tuple[str, ...] = ("series",)
    order: tuple[str, ...] = ("quote_date",)
    bounded: bool = False
    dealt_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if isinstance(self.keys, str) or isinstance(self.order, str) or not self.order:
            raise ValueError(
                "keys and order are sequences of column names, and order needs at least one"
            )

    @property
    def columns(self) -> list[str]:
        """The columns that uniquely identify a row."""
        return [*self.keys, *self.order]

    @property
    def time(self) -> str:
        """The name of the date or timestamp column."""
        return self.order[0]

    @property
    def is_daily(self) -> bool:
        """Whether rows are ordered only by a date column, regardless of its stored data type."""
        return list(self.order) in (["quote_date"], [DATE_HEADER])

    def over(self, frame: str = "") -> str:
        """Build a per-series ``OVER`` clause. All frames share a partitioning and ordering, so need one shuffle."""
        partition_clause = (
            f"PARTITION BY {', '.join(quote_all(self.keys))}" if self.keys else ""
        )
        return f"OVER ({partition_clause} ORDER BY {', '.join(quote_all(self.order))} {frame})"

    def require_columns(self, df: DataFrame) -> None:
        """Raise ValueError if ``df`` is missing any key or order column."""
        missing = [name for name in self.columns if name not in df.columns]
        if missing:
            raise ValueError(f"the table lacks the columns {missing}")

    def fits_one_task(self, df: DataFrame) -> bool:
        """Return whether every series in ``df`` is known to have a bounded length."""
        self.require_columns(df)
        return self.bounded or [df.schema[name].dataType for name in self.order] == [
            DateType()
        ]

    def require_bounded(self, df: DataFrame) -> None:
        """Raise ValueError if a series could be too long for one task."""
        if not self.fits_one_task(df):
            raise ValueError(
                f"series ordered by {list(self.order)} have no bound on their length: "
                "order them by a date, or use quotemill.operators.long_series"
            )

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition bounded series across all tasks. Spark skips the shuffle if the partitioning already matches.

        The partition count is explicit and scales with the input. Otherwise AQE would coalesce partitions by input
        size, even though per-series work is compute-intensive and often outputs twenty times as many bytes.
        """
        self.require_bounded(df)
        partition_keys = self.dealt_by or self.keys
        return (
            df.repartition(sorting_parallelism(df), *quote_all(partition_keys))
            if partition_keys
            else df
        )


DAILY = Timeline()
# A series' five standard fields have no extra_name and share a task. Extra fields are unlimited, so partition by name.
EXTRA_TIMELINE = Timeline(keys=("series", "extra_name"))
FIELD_TIMELINE = Timeline(
    keys=(*EXTRA_TIMELINE.keys, "field_name"), dealt_by=EXTRA_TIMELINE.keys
)
INTRADAY = Timeline(order=("quoted_at", "quote_id"))
