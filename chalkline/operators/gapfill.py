"""Impute missing values in a time series from observations on the same day.

An *anchor* is a row with no missing values, on or off the grid; imputed rows are
never used as anchors. On a day with more than ``MAX_ANCHORS_FOR_MEAN`` anchors,
numeric values are linearly interpolated between the surrounding anchors, or
extrapolated from the nearest two at either end of the day, and rounded half to
even to a whole number. With fewer anchors interpolation is unreliable, so their
unrounded mean is used. Categorical values are forward-filled from the previous
anchor, or back-filled from the next if there is no previous one.

Each anchor therefore defines a *segment* of the day that ends at the next anchor;
the first segment also covers the time before its anchor. A segment has one
interpolation line and one category, so a single window pass can fill a day
without building a grid and joining to it.

The input must have at most one row per series and minute, with NaN replaced by
null. A window partition holds one day of one series, so at most 1440 rows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    greatest,
    lag,
    last,
    lead,
    lit,
    rint,
    struct,
    when,
    zeroifnull,
)

from chalkline.functions.clock import MINUTES_PER_DAY, timestamp_at_minute
from chalkline.operators.grid import SlotGrid, with_grid_alignment, with_date_and_minute

MAX_ANCHORS_FOR_MEAN = 5


@dataclass(frozen=True)
class SeriesSpec:
    """The columns of a time series. A row counts as measured if the first of its ``measures`` is not null."""

    keys: tuple[str, ...]
    measures: tuple[str, ...]
    non_negative: tuple[str, ...] = ()
    categories: tuple[str, ...] = ()

    @property
    def values(self) -> tuple[str, ...]:
        """The columns that must be non-null in an anchor."""
        return self.measures + self.categories


GYM_SERIES = SeriesSpec(
    keys=("gym_name",),
    measures=("occupancy", "waiting", "weather_temp"),
    non_negative=("occupancy", "waiting"),
    categories=("weather_status",),
)
AREA_SERIES = SeriesSpec(
    keys=("gym_name", "area"), measures=("occupancy",), non_negative=("occupancy",)
)


def fill_slots(
    df: DataFrame, grid: SlotGrid, series: SeriesSpec = GYM_SERIES
) -> DataFrame:
    """Return one complete row per slot for each day with an anchor: ``keys``, ``ts``, the values and ``filled``.

    Anchors on a slot are returned unchanged. A slot whose row was measured but is missing
    another value is omitted, so that an estimate never overwrites a measurement.
    """
    measured = with_grid_alignment(df, grid, series.keys).filter(
        col(series.measures[0]).isNotNull()
    )
    incomplete = collect_list(expr("if(anchor IS NULL, minute, NULL)")).over(
        _full_day_window(series)
    )
    anchors = (
        _with_anchor(measured, series)
        .select(
            *series.keys,
            "obs_date",
            "phase",
            "anchor",
            incomplete.alias("incomplete"),
            *_anchor_context_columns(series),
        )
        .filter("anchor IS NOT NULL")
    )
    start = "if(previous IS NULL, 0, anchor.minute)"
    first_slot = f"{start} + pmod(phase - {start}, {grid.interval})"
    end = f"coalesce(next.minute, {MINUTES_PER_DAY}) - 1"
    slot_minutes = expr(
        f"explode(if({first_slot} <= {end}, sequence({first_slot}, {end}, {grid.interval}), NULL))"
    )
    minute = col("minute")
    slots = anchors.withColumn("minute", slot_minutes).filter(
        grid.window.contains(minute) & ~array_contains("incomplete", minute)
    )
    is_anchor = expr("minute = anchor.minute")
    values = [
        when(is_anchor, col(f"anchor.{name}"))
        .otherwise(_estimate_value(name, series))
        .alias(name)
        for name in series.values
    ]
    return slots.select(
        *series.keys,
        timestamp_at_minute("obs_date", minute).alias("ts"),
        *values,
        (~is_anchor).alias("filled"),
    )


def fill_nulls(df: DataFrame, series: SeriesSpec = GYM_SERIES) -> DataFrame:
    """Impute all value columns of unmeasured rows, without adding or removing rows.

    ``fill_kind`` is ``kept``, ``line``, ``mean``, or ``empty`` on a day without anchors.
    """
    with_context = _with_anchor(with_date_and_minute(df), series).select(
        "*", *_anchor_context_columns(series)
    )
    anchor_segment = expr("if(anchor IS NULL, NULL, struct(previous, anchor, next))")
    running_window = _day_window(series).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    segment = coalesce(
        last(anchor_segment, ignorenulls=True).over(running_window),
        first(anchor_segment, ignorenulls=True).over(_full_day_window(series)),
    )
    segmented = with_context.withColumn("stretch", segment).select(
        *df.columns, "minute", "n_anchors", "means", "stretch.*"
    )
    is_measured = col(series.measures[0]).isNotNull()
    n_anchors = col("n_anchors")
    fill_kind = (
        when(is_measured, "kept")
        .when(n_anchors > MAX_ANCHORS_FOR_MEAN, "line")
        .when(n_anchors > 0, "mean")
    )
    values = {
        name: when(is_measured, col(name)).otherwise(_estimate_value(name, series))
        for name in series.values
    }
    return segmented.withColumns(
        {**values, "fill_kind": fill_kind.otherwise("empty")}
    ).select(*df.columns, "fill_kind")


def estimate_leave_one_out(df: DataFrame, series: SeriesSpec = GYM_SERIES) -> DataFrame:
    """Return each anchor's values, with an ``estimate`` struct imputed from the day's other anchors.

    Days with only one anchor are omitted.
    """
    day_window = _day_window(series)
    anchors = _with_anchor(with_date_and_minute(df), series).filter(
        "anchor IS NOT NULL"
    )
    # The mean is only used when there are few enough anchors for these two frames to cover all the others.
    frames = (
        day_window.rowsBetween(-MAX_ANCHORS_FOR_MEAN, -1),
        day_window.rowsBetween(1, MAX_ANCHORS_FOR_MEAN),
    )
    sums = [
        sum(zeroifnull(F.sum(name).over(frame)) for frame in frames).alias(name)
        for name in series.measures
    ]
    with_context = anchors.withColumns(
        {
            "before_previous": lag("anchor", 2).over(day_window),
            "previous": lag("anchor").over(day_window),
            "next": lead("anchor").over(day_window),
            "after_next": lead("anchor", 2).over(day_window),
            "n_others": count("*").over(_full_day_window(series)) - 1,
            "sums": struct(*sums),
        }
    ).filter("n_others > 0")
    left = expr("if(next IS NULL, before_previous, coalesce(previous, next))")
    right = expr("if(previous IS NULL, after_next, coalesce(next, previous))")
    n_others = col("n_others")
    measures = [
        when(
            n_others > MAX_ANCHORS_FOR_MEAN,
            _interpolate_linear(left, right, name, series),
        )
        .otherwise(col(f"sums.{name}") / n_others)
        .alias(name)
        for name in series.measures
    ]
    categories = [
        coalesce("previous", "next")[name].alias(name) for name in series.categories
    ]
    return with_context.select(
        *series.keys,
        "ts",
        *series.values,
        struct(*measures, *categories).alias("estimate"),
    )


def _day_window(series: SeriesSpec) -> WindowSpec:
    return Window.partitionBy("obs_date", *series.keys).orderBy("minute")


def _full_day_window(series: SeriesSpec) -> WindowSpec:
    return _day_window(series).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def _with_anchor(df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Add ``anchor``: a struct of the row's minute and values, or null if any value is missing."""
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in series.values)
    return df.withColumn(
        "anchor", when(expr(is_complete), struct("minute", *series.values))
    )


def _anchor_context_columns(series: SeriesSpec) -> list[Column]:
    """Return columns for the previous and next anchors, and for the count and means of the day's anchors."""
    day_window = _day_window(series)
    full_day_window = _full_day_window(series)
    means = (
        avg(f"anchor.{name}").over(full_day_window).alias(name)
        for name in series.measures
    )
    return [
        expr("lag(anchor) IGNORE NULLS").over(day_window).alias("previous"),
        expr("lead(anchor) IGNORE NULLS").over(day_window).alias("next"),
        count("anchor").over(full_day_window).alias("n_anchors"),
        struct(*means).alias("means"),
    ]


def _estimate_value(name: str, series: SeriesSpec) -> Column:
    """Estimate column ``name`` at ``minute``, which must be in the segment of ``anchor``."""
    if name in series.categories:
        return col(f"anchor.{name}")
    interpolated = _interpolate_linear(
        expr("if(next IS NULL, previous, anchor)"),
        expr("coalesce(next, anchor)"),
        name,
        series,
    )
    return when(col("n_anchors") > MAX_ANCHORS_FOR_MEAN, interpolated).otherwise(
        col(f"means.{name}")
    )


def _interpolate_linear(
    left: Column, right: Column, name: str, series: SeriesSpec
) -> Column:
    # Compute the per-second slope first: a different order of operations would round some ties the other way.
    slope = (right[name] - left[name]) / ((right["minute"] - left["minute"]) * 60)
    # Adding zero normalizes -0.0 to 0.0.
    rounded = rint(slope * ((col("minute") - left["minute"]) * 60) + left[name]) + 0.0
    return greatest(rounded, lit(0.0)) if name in series.non_negative else rounded
