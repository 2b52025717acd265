"""Running totals and lag/lead over groups that may be too large for one task."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerloom.functions.columns import fill_null
from ledgerloom.operators.joins import join_aggregated_lookup
from ledgerloom.sources.scratch import materialize

# A slice is a fraction of a shuffle partition, large enough to justify a task and small enough for
# one task to sort.
SLICES_PER_PARTITION = 4
MIN_ROWS_PER_SLICE = 20_000
MAX_ROWS_PER_SLICE = 5_000_000
# Caps the sample and broadcast sizes regardless of input size.
MAX_SLICES = 50_000
SAMPLES_PER_SLICE = 20


class SkewAwareWindow:
    """Window functions partitioned by `keys` and sorted by `order_by` that split skewed groups.

    A plain window sorts each group in one task. This class samples `reference` to find oversized
    groups and picks cut points that range-partition them into slices. The window then runs per
    slice, and values needed from other slices come from a table with one row per slice. The rows
    are still shuffled only once, and if no group is oversized the plan is a plain window.

    Cut points only affect how work is distributed, never the result. So `reference` can be any
    DataFrame that is cheap to scan and distributed like the input, such as the table before
    deduplication. Null keys form a group, nulls sort first, and the ordering must not have ties.
    """

    def __init__(
        self,
        reference: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        slices: int | None = None,
    ):
        self._keys = list(keys)
        self._order = list(order_by)
        cut_points = self._draw_cut_points(reference.select(*keys, *order_by), slices)
        # Collect once, so that every stage and every retried task uses the same cut points.
        collected = cut_points.toArrow()
        self._most_cuts = max((len(points) for points in collected["_cuts"]), default=0)
        if self._most_cuts:
            self._cuts = reference.sparkSession.createDataFrame(
                collected, cut_points.schema
            )

    def between_steps(self, df: DataFrame) -> DataFrame:
        """Materialize the result between chained window steps if any group is split.

        With split groups each step reads its input twice, so the work would otherwise double with
        every step in the chain.
        """
        return materialize(df, "sequence") if self._most_cuts else df

    def running_totals(self, df: DataFrame, **amounts: Column) -> DataFrame:
        """Add a cumulative sum of each amount within the group, including the current row.

        Null amounts count as 0. The running total of `lit(1)` gives the row number.
        """
        sums = {name: F.sum(fill_null(amount, 0)) for name, amount in amounts.items()}
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        sliced = self._sliced(df)
        windowed = sliced.withColumns(
            {name: total.over(running_window) for name, total in sums.items()}
        )
        if not self._most_cuts:
            return windowed
        preceding_slices = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        offsets = [
            F.sum(sums[name]).over(preceding_slices).alias(f"_open_{name}")
            for name in sums
        ]
        totals = {name: F.col(name) + fill_null(f"_open_{name}", 0) for name in sums}
        combined = self._carry(windowed, sliced, offsets).withColumns(totals)
        return combined.drop(*(f"_open_{name}" for name in sums))

    def with_previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add `previous`, a struct of the columns from the previous row; null if there is none."""
        return self._with_neighbour(df, "previous", columns, F.lag, F.max_by)

    def with_next(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add `next`, a struct of the columns from the next row; null if there is none."""
        return self._with_neighbour(df, "next", columns, F.lead, F.min_by)

    def _with_neighbour(
        self,
        df: DataFrame,
        name: str,
        columns: Sequence[str],
        shift_fn: Callable,
        boundary_agg: Callable,
    ) -> DataFrame:
        values = F.struct(*columns)
        sliced = self._sliced(df)
        windowed = sliced.withColumn(name, shift_fn(values).over(self._window()))
        if not self._most_cuts:
            return windowed
        adjacent_slice_row = shift_fn(
            boundary_agg(values, F.struct(*self._order))
        ).over(self._across_slices())
        combined = self._carry(windowed, sliced, [adjacent_slice_row.alias("_beyond")])
        return combined.withColumn(name, F.coalesce(name, "_beyond")).drop("_beyond")

    def _window(self) -> WindowSpec:
        partition_cols = [*self._keys, "_slice"] if self._most_cuts else self._keys
        return Window.partitionBy(*partition_cols).orderBy(*self._order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self._keys).orderBy("_slice")

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add `_slice`, the count of the group's cut points up to the row, using binary search."""
        if not self._most_cuts:
            return df
        sliced = join_aggregated_lookup(
            df, F.broadcast(self._cuts), self._keys, "left", match_nulls=True
        )
        slice_index = F.lit(0)
        for power in reversed(range(self._most_cuts.bit_length())):
            step = 1 << power
            reaches_cut = F.get("_cuts", slice_index + (step - 1)) <= F.struct(
                *self._order
            )
            sliced = sliced.withColumn(
                "_slice", slice_index + F.when(reaches_cut, step).otherwise(0)
            )
            slice_index = F.col("_slice")
        return sliced.withColumn("_is_cut", F.col("_cuts").isNotNull()).drop("_cuts")

    def _carry(
        self, windowed: DataFrame, sliced: DataFrame, aggregates: Sequence[Column]
    ) -> DataFrame:
        """Compute cross-slice aggregates and join them to the rows of split groups.

        Split groups have at most two slices per cut point, so the aggregates are safe to broadcast.
        """
        slice_keys = [*self._keys, "_slice"]
        per_slice = sliced.filter("_is_cut").groupBy(*slice_keys).agg(*aggregates)
        joined = join_aggregated_lookup(
            windowed, F.broadcast(per_slice), slice_keys, "left", match_nulls=True
        )
        return joined.drop("_slice", "_is_cut")

    def _draw_cut_points(self, df: DataFrame, slices: int | None) -> DataFrame:
        """Sample sorted `_cuts` for each large group, at most 2 * `MAX_SLICES` points in total."""
        row_count = max(df.count(), 1)
        if slices is None:
            partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            target_slices = min(
                SLICES_PER_PARTITION * partitions, row_count // MIN_ROWS_PER_SLICE
            )
            slices = max(target_slices, row_count // MAX_ROWS_PER_SLICE)
        sample_size = min(slices, MAX_SLICES) * SAMPLES_PER_SLICE
        sample = df.sample(min(1.0, sample_size / row_count), seed=0).limit(
            2 * sample_size
        )
        row_number = F.row_number().over(
            Window.partitionBy(*self._keys).orderBy(*self._order)
        )
        return (
            sample.withColumn("_ends_slice", row_number % SAMPLES_PER_SLICE == 0)
            .filter("_ends_slice")
            .groupBy(*self._keys)
            .agg(F.sort_array(F.collect_set(F.struct(*self._order))).alias("_cuts"))
        )


def with_validity_dates(
    df: DataFrame, window: SkewAwareWindow, start: str, default_end: date
) -> DataFrame:
    """Add `begin_date` and `end_date`: each row is valid until the day before the next one starts.

    The last row, and any row whose successor has a null start, ends on `default_end`. A row that
    would not be valid beyond its first day is dropped, but still sets the previous row's end date.
    """
    begin = F.col("begin_date")
    end = F.col("end_date")
    day_before_next = F.date_sub(F.col("next")[start], 1)
    return (
        window.with_next(df, start)
        .withColumns(
            {
                "begin_date": F.col(start),
                "end_date": fill_null(day_before_next, default_end),
            }
        )
        .filter(begin.isNull() | (begin < end))
        .drop("next")
    )


def period_to_date_window(
    keys: Sequence[str], period_cols: Sequence[str]
) -> WindowSpec:
    """Return a cumulative window from a group's first period through the current one.

    Use only on data already aggregated to one row per group and period, so partitions stay small.
    """
    window = Window.partitionBy(*keys).orderBy(*period_cols)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
