"""The regular grid of time slots at which a series is expected to have rows.

A series is the set of rows that share ``keys``; every operator expects a ``ts`` column.
Operations over a whole series first aggregate it to one row per date, so their cost
depends on the date range, not on the sampling frequency.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_prepend,
    ceil,
    coalesce,
    col,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    expr,
    first,
    floor,
    get,
    greatest,
    lead,
    least,
    lit,
    pmod,
    sequence,
    size,
    to_date,
    transform,
    unix_date,
    when,
)

from chalkline.functions.clock import (
    MINUTES_PER_DAY,
    OPENING_HOURS,
    SLOT_MINUTES,
    DailyWindow,
    timestamp_at_minute,
    minute_of_day,
)
from chalkline.functions.minutes import collect_minute_bitset, has_minute
from chalkline.operators.computed import with_computed_column
from chalkline.operators.lookup import lookup_join

GYM_KEYS = ("gym_name",)

# The daily sampling window of the legacy log.
LEGACY_START = "07:20"
LEGACY_END = "23:40"

_DAYS_PER_CHUNK = 128


@dataclass(frozen=True)
class SlotGrid:
    """Slots every ``interval`` minutes from midnight on a series' first date, restricted to ``window``.

    The start of the window is a slot only if it falls on a multiple of the interval. If the
    interval does not divide a day evenly, the sequence continues across midnight and each
    date has its own *phase*: the minute of its first multiple.
    """

    interval: int
    window: DailyWindow

    def __post_init__(self):
        if not isinstance(self.interval, int) or self.interval < 1:
            raise ValueError(
                f"the interval must be a positive number of minutes, not {self.interval!r}"
            )

    @classmethod
    def of(
        cls,
        interval: int = SLOT_MINUTES,
        start: str = LEGACY_START,
        end: str = LEGACY_END,
    ) -> "SlotGrid":
        """Create a grid with a window between two ``HH:MM`` times."""
        return cls(interval, DailyWindow.between(start, end))

    @property
    def repeats_daily(self) -> bool:
        """Whether every date has the same slots."""
        return MINUTES_PER_DAY % self.interval == 0

    @property
    def daily_slots(self) -> list[int]:
        """The slots shared by every date, as ascending minutes of the day."""
        self.require_daily()
        return [
            minute
            for minute in range(0, MINUTES_PER_DAY, self.interval)
            if self.window.contains(minute)
        ]

    def phase(self, date_col: str, first_day: Column) -> Column:
        """Return the phase of the date in ``date_col`` for a series starting on ``first_day``."""
        if self.repeats_daily:
            return lit(0)
        return pmod(
            datediff(first_day, date_col).cast("bigint") * MINUTES_PER_DAY,
            lit(self.interval),
        ).cast("int")

    def slots(self, phase: Column) -> Column:
        """Return the slots of a date with the given ``phase``, as ascending minutes of the day."""
        if self.repeats_daily:
            return expr(f"array({', '.join(map(str, self.daily_slots))})").cast(
                "array<int>"
            )
        multiples = sequence(phase, phase + (MINUTES_PER_DAY - 1), lit(self.interval))
        return F.filter(
            multiples,
            lambda minute: (minute < MINUTES_PER_DAY) & self.window.contains(minute),
        )

    def count_slots(self, n_days: Column) -> Column:
        """Count the slots in a series' first ``n_days`` dates, using the fact that slot times repeat in a cycle."""
        if self.repeats_daily:
            return n_days.cast("bigint") * len(self.daily_slots)
        cycle_length = MINUTES_PER_DAY // math.gcd(MINUTES_PER_DAY, self.interval)
        in_window = (
            self.window.contains(step * self.interval % MINUTES_PER_DAY)
            for step in range(cycle_length)
        )
        prefix_sums = list(accumulate(in_window, initial=0))
        n_multiples = ceil(n_days.cast("bigint") * MINUTES_PER_DAY / self.interval)
        n_in_last_cycle = get(
            expr(f"array({', '.join(map(str, prefix_sums))})"),
            (n_multiples % cycle_length).cast("int"),
        )
        return floor(n_multiples / cycle_length) * prefix_sums[-1] + n_in_last_cycle

    def is_slot(self, minute: Column, phase: Column | int = 0) -> Column:
        """Return whether a minute of the day is a slot."""
        return (minute % self.interval == phase) & self.window.contains(minute)

    def require_daily(self) -> None:
        """Raise ``ValueError`` unless every date has the same slots."""
        if not self.repeats_daily:
            raise ValueError(
                f"the interval must divide a day, which {self.interval} minutes do not"
            )


LEGACY_GRID = SlotGrid.of()
OPENING_GRID = SlotGrid(SLOT_MINUTES, OPENING_HOURS)


def with_date_and_minute(df: DataFrame) -> DataFrame:
    """Add ``obs_date`` and ``minute`` of the day from ``ts``."""
    return df.withColumns({"obs_date": to_date("ts"), "minute": minute_of_day("ts")})


def with_grid_alignment(
    df: DataFrame, grid: SlotGrid, keys: Sequence[str] = GYM_KEYS
) -> DataFrame:
    """Add ``obs_date``, ``minute``, the date's ``phase`` and an ``on_grid`` flag.

    If the grid repeats daily, this is row-wise arithmetic and needs no shuffle.
    """
    dated = with_date_and_minute(df)
    if not grid.repeats_daily:
        first_days = dated.groupBy(*keys).agg(F.min("obs_date").alias("first_day"))
        dated = lookup_join(dated, first_days, keys, spread_by=["ts"])
    with_phase = dated.withColumn(
        "phase", grid.phase("obs_date", col("first_day"))
    ).drop("first_day")
    return with_phase.withColumn("on_grid", grid.is_slot(col("minute"), col("phase")))


def filter_on_grid(
    df: DataFrame, grid: SlotGrid, keys: Sequence[str] = GYM_KEYS
) -> DataFrame:
    """Return the rows that fall exactly on a slot."""
    return with_grid_alignment(df, grid, keys).filter("on_grid").select(df.columns)


def find_off_grid(
    df: DataFrame, grid: SlotGrid, keys: Sequence[str] = GYM_KEYS
) -> DataFrame:
    """Return the off-grid rows, with a ``reason`` and ``minutes_late`` since the previous multiple of the interval."""
    minute = col("minute")
    return (
        with_grid_alignment(df, grid, keys)
        .filter("NOT on_grid")
        .select(
            *df.columns,
            when(grid.window.contains(minute), "between_slots")
            .otherwise("outside_window")
            .alias("reason"),
            pmod(minute - col("phase"), lit(grid.interval)).alias("minutes_late"),
        )
    )


def build_grid_calendar(
    df: DataFrame, grid: SlotGrid, keys: Sequence[str] = GYM_KEYS
) -> DataFrame:
    """Return one row per series and date in its date range, with the date's ``slots`` and the ``missing`` ones.

    ``n_missing`` is the total for the series. A single mistyped year can add centuries of empty
    dates, so their slots are counted arithmetically and generated in chunks across many tasks.
    """
    series_window = Window.partitionBy(*keys)
    by_date = series_window.orderBy("obs_date")
    first_day = col("first_day")
    # Dates are offsets from the series' first date. Each logged date also covers the gap up to the next one.
    day_offset = datediff("obs_date", first_day)
    end_offset = col("end_no")
    chunk_start = col("piece")
    missing_slots = F.filter(
        grid.slots(grid.phase("obs_date", first_day)),
        lambda slot: ~has_minute("logged", slot),
    )
    n_missing = (
        size("unseen") + grid.count_slots(end_offset) - grid.count_slots(day_offset + 1)
    )
    return (
        _logged_minutes(df, keys)
        .withColumns(
            {
                "first_day": first("obs_date").over(by_date),
                "next_day": lead("obs_date").over(by_date),
            }
        )
        .withColumns(
            {
                "end_no": coalesce(datediff("next_day", first_day), day_offset + 1),
                "unseen": missing_slots,
            }
        )
        .withColumn("n_missing", F.sum(n_missing).over(series_window))
        .withColumn(
            "piece", explode(sequence(day_offset, end_offset - 1, lit(_DAYS_PER_CHUNK)))
        )
        .repartition("piece", *keys)
        .withColumn(
            "day_no",
            explode(
                sequence(
                    chunk_start, least(chunk_start + _DAYS_PER_CHUNK, end_offset) - 1
                )
            ),
        )
        .withColumn("day", date_add(first_day, "day_no"))
        .withColumn("slots", grid.slots(grid.phase("day", first_day)))
        .select(
            *keys,
            col("day").alias("obs_date"),
            "slots",
            when(col("day") == col("obs_date"), col("unseen"))
            .otherwise(col("slots"))
            .alias("missing"),
            "n_missing",
        )
    )


def expand_days(calendar: DataFrame, minutes_col: str) -> DataFrame:
    """Explode the array ``minutes_col`` of a ``build_grid_calendar`` result into rows with ``minute`` and ``ts``."""
    return calendar.withColumn("minute", explode(minutes_col)).withColumn(
        "ts", timestamp_at_minute("obs_date", "minute")
    )


def _logged_minutes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    daily_bitsets = (
        with_date_and_minute(df)
        .groupBy(*keys, "obs_date")
        .agg(collect_minute_bitset("minute").alias("logged"))
    )
    return with_computed_column(daily_bitsets, "logged", col("logged"))


def find_missing_slots(
    df: DataFrame, grid: SlotGrid, keys: Sequence[str] = GYM_KEYS
) -> DataFrame:
    """Return the ``ts`` of each slot where a series has no row, with the series' total ``n_missing``."""
    return expand_days(build_grid_calendar(df, grid, keys), "missing").select(
        *keys, "ts", "n_missing"
    )


def complete_grid(
    df: DataFrame, grid: SlotGrid, keys: Sequence[str] = GYM_KEYS
) -> DataFrame:
    """Add a row for every missing slot, with all columns null except ``keys`` and ``ts``."""
    return df.unionByName(
        find_missing_slots(df, grid, keys).drop("n_missing"), allowMissingColumns=True
    )


def find_outages(
    df: DataFrame, grid: SlotGrid, keys: Sequence[str] = GYM_KEYS
) -> DataFrame:
    """Return the runs of consecutive missing slots between two logged slots. A run can span multiple days.

    Slots are indexed consecutively across dates, so an outage is detected as a gap
    between adjacent logged indices, without enumerating the missing slots.
    """
    slots_per_day = len(grid.daily_slots)
    slots = grid.slots(lit(0))

    def to_epoch_day(slot_index: Column) -> Column:
        return floor(slot_index / slots_per_day)

    def to_slot_time(slot_index: Column) -> Column:
        minute = get(slots, pmod(slot_index, lit(slots_per_day)).cast("int"))
        return timestamp_at_minute(
            date_from_unix_date(to_epoch_day(slot_index).cast("int")), minute
        )

    day_start_index = unix_date("obs_date").cast("bigint") * slots_per_day
    logged_indices = transform(
        slots, lambda slot, i: when(has_minute("logged", slot), day_start_index + i)
    )
    prev_last_index = expr("lag(array_max(covered)) IGNORE NULLS").over(
        Window.partitionBy(*keys).orderBy("obs_date")
    )
    adjacent_pairs = (
        _logged_minutes(df, keys)
        .withColumn("covered", array_compact(logged_indices))
        .withColumn("previous", array_prepend("covered", prev_last_index))
        .selectExpr(*keys, "inline(arrays_zip(previous, covered))")
    )
    before = col("previous")
    after = col("covered")
    return adjacent_pairs.filter(after - before > 1).select(
        *keys,
        to_slot_time(before + 1).alias("first_missing"),
        to_slot_time(after - 1).alias("last_missing"),
        (after - before - 1).alias("n_slots"),
        greatest(to_epoch_day(after) - to_epoch_day(before) - 1, lit(0)).alias(
            "n_whole_days"
        ),
    )
