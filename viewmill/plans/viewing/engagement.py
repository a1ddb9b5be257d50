"""Per-user engagement metrics over multiple lookback windows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from viewmill.operators.lookups import join_lookups
from viewmill.operators.periods import (
    LookbackPeriod,
    rollup_partial_totals,
    period_total_sql,
    aggregate_by_period_set,
)
from viewmill.plans.catalog.dimensions import (
    GENRES,
    HIGHLIGHT_PATTERNS,
    build_genre_flags,
    build_genre_lists,
    filter_highlight_shows,
    with_highlight_matches,
)
from viewmill.settings import HISTORY_CUTOFF_DATE, LOOKBACK_WINDOWS

# The only livestream type that does not count as live.
ON_DEMAND_CHANNEL = "odc"

# Output column order. Metrics for additional owners and genres are appended.
_METRIC_ORDER = (
    "vv_last",
    "wt_last",
    "vv_network_content",
    "vv_house_content",
    "vv_reality",
    "vv_comedy",
    "vv_vod",
    "vv_live",
    "vv_fiction",
    "ads",
    "vv_anime",
    "vv_show",
)

_NON_METRIC_COLUMNS = (
    "entitlement_id",
    "distribution_tenant",
    "device_platform",
    "loaded_at",
)


@dataclass(frozen=True)
class EngagementRules:
    """Configuration for computing engagement metrics.

    The defaults reproduce the profile table's legacy values. Three flags correct their known
    inconsistencies:

    - ``cap_at_as_of`` excludes rows dated after the reporting date.
    - ``dedupe_highlights`` counts a view once, even if multiple highlight entries match it.
    - ``uniform_metrics`` makes the 14-day window consistent with the others. Otherwise it matches
      only lowercase "reality", and profiles omit its anime count.
    """

    windows: tuple[int, ...] = LOOKBACK_WINDOWS
    floor: date | None = HISTORY_CUTOFF_DATE
    highlight_patterns: tuple[str, ...] = HIGHLIGHT_PATTERNS
    content_owners: tuple[str, ...] = ("NETWORK", "HOUSE")
    genres: tuple[str, ...] = GENRES
    on_demand_channel: str = ON_DEMAND_CHANNEL
    cap_at_as_of: bool = False
    dedupe_highlights: bool = False
    uniform_metrics: bool = False

    @property
    def metrics(self) -> list[str]:
        """Names of the metrics computed for each window, in output order."""
        names = ["vv_last", "wt_last", "vv_vod", "vv_live", "ads", "vv_show"]
        names += [_owner_metric_name(owner) for owner in self.content_owners]
        names += [f"vv_{genre}" for genre in self.genres]
        return list(
            dict.fromkeys([name for name in _METRIC_ORDER if name in names] + names)
        )


DEFAULT_ENGAGEMENT_RULES = EngagementRules()
CORRECTED_ENGAGEMENT_RULES = EngagementRules(
    floor=None, cap_at_as_of=True, dedupe_highlights=True, uniform_metrics=True
)


def is_live(on_demand_channel: str = ON_DEMAND_CHANNEL) -> Column:
    """Return whether a view is live, or null if ``livestream_type`` is null."""
    return col("livestream_type") != on_demand_channel


def window_column_name(metric: str, days: int) -> str:
    """Return the column name for a metric and window, such as ``ads_30d``."""
    return f"{metric}_{days}d"


def enrich_views(
    video_views: DataFrame,
    assets: DataFrame,
    asset_genres: DataFrame,
    rules: EngagementRules = DEFAULT_ENGAGEMENT_RULES,
) -> DataFrame:
    """Enrich views with ``genre_list`` and highlight titles matched by media or Gracenote ID.

    A view matching multiple highlight entries produces one row per combination, unless
    ``rules.dedupe_highlights`` is set, which keeps the minimum title per ID.
    """
    highlights = filter_highlight_shows(assets, rules.highlight_patterns)
    if rules.dedupe_highlights:
        highlights = highlights.groupBy("media_id").agg(F.min("tvshow_title"))
    views = _filter_after_cutoff(video_views, rules).drop(
        "device_platform", "loaded_at"
    )
    return join_lookups(
        views,
        build_genre_lists(asset_genres),
        highlights.toDF("media_id", "title_by_media"),
        highlights.toDF("gracenote_id", "title_by_gracenote"),
    )


def compute_engagement_metrics(
    video_views: DataFrame,
    assets: DataFrame,
    asset_genres: DataFrame,
    dates: Sequence[date],
    rules: EngagementRules = DEFAULT_ENGAGEMENT_RULES,
) -> DataFrame:
    """Compute metrics per reporting date (``as_of``), window and user with views in that window.

    ``vv_last`` counts distinct playbacks and ``wt_last`` sums watch time in seconds. ``ads`` is
    total prerolls plus total midrolls, so it is null if either has only null values. The other
    metrics count viewing records, and may therefore exceed ``vv_last``.
    """
    periods = [
        LookbackPeriod(as_of, days, rules.cap_at_as_of)
        for as_of in dates
        for days in rules.windows
    ]
    partial_totals = _compute_partial_totals(
        video_views, assets, asset_genres, periods, rules
    )
    metric_exprs = [
        f"{_metric_sql(name, 'window_days', '`{}`'.format, rules)} AS `{name}`"
        for name in rules.metrics
    ]
    totals = rollup_partial_totals(partial_totals, ["user_id"], periods)
    return totals.selectExpr("as_of", "window_days", "user_id", *metric_exprs)


def compute_engagement_per_user(
    video_views: DataFrame,
    assets: DataFrame,
    asset_genres: DataFrame,
    as_of: date,
    rules: EngagementRules = DEFAULT_ENGAGEMENT_RULES,
) -> DataFrame:
    """Return the metrics of :func:`compute_engagement_metrics` for one date in wide format.

    There is one column per metric and window, which is null if the user has no views in it.
    """
    periods = [
        LookbackPeriod(as_of, days, rules.cap_at_as_of) for days in rules.windows
    ]

    def build_metric_column(name: str, index: int, days: int) -> Column:
        sql = _metric_sql(
            name, str(days), lambda total: period_total_sql(total, index), rules
        )
        return expr(f"{sql} AS `{window_column_name(name, days)}`")

    columns = [
        build_metric_column(name, *window)
        for window in enumerate(rules.windows)
        for name in rules.metrics
    ]
    partial_totals = _compute_partial_totals(
        video_views, assets, asset_genres, periods, rules
    )
    # Shuffle before aggregating: each user has few partial totals, far narrower than the output row.
    return partial_totals.repartition("user_id").groupBy("user_id").agg(*columns)


def engagement_windows(
    user_metrics: DataFrame, rules: EngagementRules = DEFAULT_ENGAGEMENT_RULES
) -> DataFrame:
    """Unpivot the output of :func:`compute_engagement_per_user` to one row per user and window.

    Metrics are null for windows with no views.
    """

    def build_window_struct(days: int) -> str:
        fields = ", ".join(
            f"`{window_column_name(name, days)}` AS `{name}`" for name in rules.metrics
        )
        return f"struct({days} AS window_days, {fields})"

    structs = ", ".join(map(build_window_struct, rules.windows))
    return user_metrics.selectExpr("user_id", f"inline(array({structs}))")


def _compute_partial_totals(
    video_views: DataFrame,
    assets: DataFrame,
    asset_genres: DataFrame,
    periods: Sequence[LookbackPeriod],
    rules: EngagementRules,
) -> DataFrame:
    def enrich(views: DataFrame) -> DataFrame:
        highlights = filter_highlight_shows(assets, rules.highlight_patterns)
        genre_flags = build_genre_flags(asset_genres, rules.genres)
        return with_highlight_matches(
            views.drop(*_NON_METRIC_COLUMNS), highlights, genre_flags
        )

    conditions = _view_count_conditions(rules)
    weight = lit(1) if rules.dedupe_highlights else col("factor")
    sum_exprs = {
        "wt_last": col("total_duration_sec") * weight,
        "prerolls": col("started_ads_preroll") * weight,
        "midrolls": col("started_ads_midroll") * weight,
        **{
            name: when(condition, weight).otherwise(0)
            for name, condition in conditions.items()
        },
    }
    views = _filter_after_cutoff(video_views, rules)
    distinct_columns = {"vv_last": "entitlement_id"}
    return aggregate_by_period_set(
        views, ["user_id"], periods, sum_exprs, distinct_columns, enrich=enrich
    )


def _metric_sql(
    name: str, days_sql: str, total_sql: Callable[[str], str], rules: EngagementRules
) -> str:
    """Build a metric's SQL expression from the SQL for the window length and its totals."""
    if name == "ads":
        return f"{total_sql('prerolls')} + {total_sql('midrolls')}"
    if name == "vv_reality" and not rules.uniform_metrics:
        return (
            f"if({days_sql} = 14, {total_sql('lower_case_reality')}, {total_sql(name)})"
        )
    return total_sql(name)


def _filter_after_cutoff(views: DataFrame, rules: EngagementRules) -> DataFrame:
    return (
        views if rules.floor is None else views.filter(col("base_date") > rules.floor)
    )


def _owner_metric_name(owner: str) -> str:
    return f"vv_{owner.lower()}_content"


def _view_count_conditions(rules: EngagementRules) -> dict[str, Column]:
    conditions = {
        **{
            _owner_metric_name(owner): col("content_owner") == owner
            for owner in rules.content_owners
        },
        **{f"vv_{genre}": col(f"is_{genre}") for genre in rules.genres},
        "vv_vod": col("media_id").isNotNull(),
        "vv_live": is_live(rules.on_demand_channel),
        "vv_show": col("is_highlight"),
    }
    if not rules.uniform_metrics and "reality" in rules.genres:
        conditions["lower_case_reality"] = col("is_lower_case_reality")
    return conditions
