"""Point-in-time lookups for a single run or a range of daily runs.

Snapshots for a `RunRange` include a ``run_date`` column. Downstream steps treat that column as an additional
key, so that a multi-day backfill scans each source table only once.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    struct,
)
from pyspark.sql.types import StructType

from wellqueue.functions.times import interval_lit, timestamp_lit
from wellqueue.operators.latest import latest_per_key

RUN_DATE = "run_date"
ONE_DAY = timedelta(days=1)

# Default as-of time for the built-in queries.
DEFAULT_RUN_TIME = datetime(2024, 1, 31, 6)


@dataclass(frozen=True)
class SingleRun:
    """A single run at a timezone-naive UTC timestamp."""

    moment: datetime

    @property
    def first(self) -> datetime:
        return self.moment

    @property
    def last(self) -> datetime:
        return self.moment

    def date(self) -> Column:
        """Return the run date as a column."""
        return lit(self.moment.date())

    def time(self) -> Column:
        """Return the run timestamp as a column."""
        return timestamp_lit(self.moment)

    def on_eve(self, df: DataFrame, date_col: str) -> DataFrame:
        """Keep rows whose ``date_col`` is the day before the run date."""
        return df.filter(col(date_col) == self.moment.date() - ONE_DAY)

    def latest_known(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        *as_of_cols: str,
    ) -> DataFrame:
        """Return the latest row per key, ignoring rows where any of ``as_of_cols`` is after the run time.

        Columns in ``as_of_cols`` are dropped unless they are also in ``order_cols``.
        """
        return latest_per_key(
            _filter_as_of(df, self.moment, as_of_cols, order_cols), keys, order_cols
        )


@dataclass(frozen=True)
class RunRange:
    """Daily runs from ``first`` to ``last``, all at the same time of day. Implements the `SingleRun` interface."""

    first: datetime
    last: datetime

    def __post_init__(self) -> None:
        if self.last < self.first or self.last.time() != self.first.time():
            raise ValueError(
                "the last run must be a whole number of days after the first"
            )

    def date(self) -> Column:
        return col(RUN_DATE)

    def time(self) -> Column:
        return self.date().cast("timestamp_ntz") + interval_lit(self._time_of_day)

    def on_eve(self, df: DataFrame, date_col: str) -> DataFrame:
        previous_day_df = df.filter(
            col(date_col).between(
                self.first.date() - ONE_DAY, self.last.date() - ONE_DAY
            )
        )
        return previous_day_df.withColumn(RUN_DATE, date_add(date_col, 1))

    def latest_known(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        *as_of_cols: str,
    ) -> DataFrame:
        return explode_run_dates(self.in_force(df, keys, order_cols, *as_of_cols))

    def in_force(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        *as_of_cols: str,
    ) -> DataFrame:
        """Return `latest_known` as validity intervals (``run_date`` to ``until``) instead of one row per run."""
        # Assign each row to the first run it is visible to, keep the latest per key and run, then forward-fill.
        cutoff_offset = interval_lit(self._time_of_day + timedelta(microseconds=1))
        visible_from_dates = [
            date_add((col(name).cast("timestamp_ntz") - cutoff_offset).cast("date"), 1)
            for name in as_of_cols
        ]
        first_run_date = greatest(lit(self.first.date()), *visible_from_dates)
        visible_df = _filter_as_of(
            df.withColumn(RUN_DATE, first_run_date), self.last, as_of_cols, order_cols
        )
        latest_df = latest_per_key(visible_df, [*keys, RUN_DATE], order_cols)

        run_window = Window.partitionBy(*keys).orderBy(RUN_DATE)
        row_struct = struct(
            *order_cols,
            *(
                name
                for name in visible_df.columns
                if name not in (*keys, *order_cols, RUN_DATE)
            ),
        )
        valid_until = coalesce(
            date_sub(lead(RUN_DATE).over(run_window), 1), lit(self.last.date())
        )
        filled_df = latest_df.select(
            *keys,
            RUN_DATE,
            F.max(row_struct).over(run_window).alias("row"),
            valid_until.alias("until"),
        )
        return filled_df.select(RUN_DATE, "until", *keys, "row.*")

    @property
    def _time_of_day(self) -> timedelta:
        return self.first - datetime.combine(self.first.date(), time.min)


AsOf = datetime | RunRange


def resolve_runs(as_of: AsOf) -> SingleRun | RunRange:
    """Wrap a datetime in a `SingleRun`, or return a `RunRange` unchanged."""
    return as_of if isinstance(as_of, RunRange) else SingleRun(as_of)


def explode_run_dates(df: DataFrame) -> DataFrame:
    """Explode each row into one row per date from ``run_date`` to ``until`` inclusive, dropping empty intervals."""
    run_dates = explode(sequence(RUN_DATE, "until"))
    return (
        df.filter(col(RUN_DATE) <= col("until"))
        .withColumn(RUN_DATE, run_dates)
        .drop("until")
    )


def run_keys(df: DataFrame) -> list[str]:
    """Return the key columns that identify a run in ``df``, or an empty list for a single run."""
    return [RUN_DATE] if RUN_DATE in df.columns else []


def select_schema_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``df`` to ``schema``, keeping ``run_date`` as the first column if present."""
    return df.to(StructType([*(df.schema[key] for key in run_keys(df)), *schema]))


def _filter_as_of(
    df: DataFrame,
    cutoff: datetime,
    as_of_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    # Use one simple comparison per column so that each predicate is pushed down to the file scan.
    for name in as_of_cols:
        df = df.filter(f"{name} IS NULL OR {name} <= TIMESTAMP_NTZ '{cutoff}'")
    return df.drop(*(name for name in as_of_cols if name not in order_cols))
