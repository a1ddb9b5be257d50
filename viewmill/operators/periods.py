"""Aggregations over many overlapping date ranges, without scanning the input once per range."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    datediff,
    explode,
    expr,
    get,
    getbit,
    least,
    lit,
)

from viewmill.functions.dates import days_before
from viewmill.operators.frames import union_by_name

# The periods that contain a day are stored as a bitmask in a signed 64-bit integer.
MAX_PERIODS = 63


class LookbackPeriod(NamedTuple):
    """A date range from ``as_of`` minus ``window_days``, open-ended unless ``ends_at_as_of``."""

    as_of: date
    window_days: int
    ends_at_as_of: bool = False

    @property
    def first_day(self) -> date:
        """The earliest day in the period."""
        return days_before(self.as_of, self.window_days)

    def holds(self, day: date) -> bool:
        """Return whether the period contains ``day``."""
        return day >= self.first_day and (day <= self.as_of or not self.ends_at_as_of)


def aggregate_by_period_set(
    df: DataFrame,
    keys: Sequence[str],
    periods: Sequence[LookbackPeriod],
    sums: Mapping[str, Column],
    distinct_cols: Mapping[str, str] | None = None,
    date_col: str = "base_date",
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Compute partial totals per key and ``_periods`` bitmask, where bit ``i`` is period ``i``.

    Each row is tagged with the set of periods that contain its date, so shuffle volume does not
    grow with the number of periods. A distinct value gets the bitwise OR of its rows' masks,
    computed by grouping on key and value, which spreads a hot key across tasks. ``enrich`` adds the
    columns that only the sums need.
    """
    if not 0 < len(periods) <= MAX_PERIODS:
        raise ValueError(f"between 1 and {MAX_PERIODS} periods can be computed at once")
    distinct_cols = distinct_cols or {}
    tagged = _tag_with_periods(df, col(date_col), periods)
    agg_exprs = [F.sum(value).alias(name) for name, value in sums.items()]
    agg_exprs += [lit(0).cast("long").alias(name) for name in distinct_cols]
    partial_dfs = [enrich(tagged).groupBy(*keys, "_periods").agg(*agg_exprs)]
    for name, column in distinct_cols.items():
        value_groups = tagged.filter(col(column).isNotNull()).groupBy(*keys, column)
        value_masks = value_groups.agg(bit_or("_periods").alias("_periods"))
        partial_dfs.append(
            value_masks.groupBy(*keys, "_periods").agg(count("*").alias(name))
        )
    return union_by_name(partial_dfs)


def period_total_sql(column: str, period_index: int) -> str:
    """Build SQL that sums a column's partial totals for one period; null if it has no rows."""
    return f"sum(if(getbit(_periods, {period_index}) = 1, `{column}`, NULL))"


def rollup_partial_totals(
    partial_totals: DataFrame, keys: Sequence[str], periods: Sequence[LookbackPeriod]
) -> DataFrame:
    """Roll up partial totals per key and non-empty period (``as_of``, ``window_days``)."""
    period_index = col("_period")
    measure_cols = partial_totals.drop(*keys, "_periods").columns
    totals = (
        partial_totals.repartition(*keys)
        .withColumn("_period", explode(lit(list(range(len(periods))))))
        .filter(getbit("_periods", period_index) == 1)
        .groupBy(*keys, period_index)
        .agg(*[F.sum(name).alias(name) for name in measure_cols])
    )
    return totals.select(
        lit([period.as_of for period in periods])[period_index].alias("as_of"),
        lit([period.window_days for period in periods])[period_index].alias(
            "window_days"
        ),
        *keys,
        *measure_cols,
    )


def aggregate_by_period(
    df: DataFrame,
    keys: Sequence[str],
    periods: Sequence[LookbackPeriod],
    sums: Mapping[str, Column],
    distinct_cols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute sums and exact distinct counts per key and period (``as_of``, ``window_days``).

    Periods in which a key has no rows are omitted.
    """
    return rollup_partial_totals(
        aggregate_by_period_set(df, keys, periods, sums, distinct_cols), keys, periods
    )


def _tag_with_periods(
    df: DataFrame, date_col: Column, periods: Sequence[LookbackPeriod]
) -> DataFrame:
    """Add the ``_periods`` bitmask from a per-day array whose last entry covers all later days."""
    first_day = min(p.first_day for p in periods)
    last_day = max(p.as_of for p in periods)
    days = [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 2)
    ]
    masks = [
        sum(period.holds(day) << bit for bit, period in enumerate(periods))
        for day in days
    ]
    mask_array = expr(f"array({', '.join(f'{mask}L' for mask in masks)})")

    # Plain date predicates are pushed down for partition pruning; the array lookup would not be.
    df = df.filter(
        date_col >= first_day if masks[-1] else date_col.between(first_day, last_day)
    )
    offset = least(datediff(date_col, lit(first_day)), lit(len(days) - 1))
    return df.withColumn("_periods", get(mask_array, offset))
