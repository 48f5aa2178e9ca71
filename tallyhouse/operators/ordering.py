"""Row numbers, running totals, lags and medians without sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.operators.keys import find_hot_keys
from tallyhouse.scratch import materialize
from tallyhouse.settings import HOT_GROUP_ROWS

SLICE = "_slice"

Order = Sequence[Column | str]


@dataclass(frozen=True)
class GroupWindows:
    """Window functions partitioned by ``keys``, with each group processed by a single task."""

    keys: Sequence[str]

    def with_previous(
        self, df: DataFrame, order_by: Sequence[str], column: str, output_col: str
    ) -> DataFrame:
        """Add the lag of ``column`` within each group as ``output_col``. ``order_by`` is ascending and must not tie."""
        return df.withColumn(output_col, F.lag(column).over(self._ordered(order_by)))

    def with_running_totals(
        self, df: DataFrame, order_by: Order, totals: Mapping[str, Column]
    ) -> DataFrame:
        """For each of ``totals``, add the group's inclusive running sum, and its full sum as ``<name>_overall``."""
        running_window = self._ordered(order_by).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = self._ordered(order_by).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            {name: F.sum(value).over(running_window) for name, value in totals.items()}
            | {
                f"{name}_overall": F.sum(value).over(full_window)
                for name, value in totals.items()
            }
        )

    def with_middle(
        self, df: DataFrame, order_by: Order, frequency: Column
    ) -> DataFrame:
        """Add ``is_middle``, flagging the one or two rows whose mean is the group's median.

        Each row represents ``frequency`` equal values.
        """
        with_counts = self.with_running_totals(df, order_by, {"_seen": frequency})
        cumulative = F.col("_seen")
        total = F.col("_seen_overall")
        return with_counts.select(
            *df.columns,
            total.between((cumulative - frequency) * 2, cumulative * 2).alias(
                "is_middle"
            ),
        )

    def _ordered(self, order_by: Order) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*order_by)


class SlicedWindows(GroupWindows):
    """Window functions for groups of any size, or for a whole table if ``keys`` is empty.

    Rows are range-partitioned into slices that are contiguous in sort order. The window runs within each slice,
    and one summary row per slice carries the result across slice boundaries. There are no more slices than
    shuffle partitions, so the window over the summaries is always small.
    """

    def sliced(self, df: DataFrame, order_by: Order) -> DataFrame:
        """Split rows into numbered slices of similar size. Boundaries are sampled, so the result is materialized."""
        return materialize(
            df.repartitionByRange(*self.keys, *order_by).withColumn(
                SLICE, F.spark_partition_id()
            )
        )

    def with_previous(
        self, df: DataFrame, order_by: Sequence[str], column: str, output_col: str
    ) -> DataFrame:
        sliced = self.sliced(df, order_by)
        slice_keys = [*self.keys, SLICE]
        last_values = sliced.groupBy(*slice_keys).agg(
            F.max_by(column, F.struct(*order_by)).alias("_last")
        )
        boundary_values = super().with_previous(
            last_values, [SLICE], "_last", "_carried"
        )
        slice_window = Window.partitionBy(*slice_keys).orderBy(*order_by)
        previous = F.when(
            F.row_number().over(slice_window) == 1, F.col("_carried")
        ).otherwise(F.lag(column).over(slice_window))
        return sliced.join(boundary_values, slice_keys).select(
            *df.columns, previous.alias(output_col)
        )

    def with_running_totals(
        self, df: DataFrame, order_by: Order, totals: Mapping[str, Column]
    ) -> DataFrame:
        sliced = self.sliced(df, order_by)
        slice_keys = [*self.keys, SLICE]
        slice_totals = sliced.groupBy(*slice_keys).agg(
            *(F.sum(value).alias(f"_own_{name}") for name, value in totals.items())
        )
        prefix_sums = super().with_running_totals(
            slice_totals,
            [SLICE],
            {f"_{name}": F.col(f"_own_{name}") for name in totals},
        )
        local_totals = GroupWindows(slice_keys).with_running_totals(
            sliced.join(prefix_sums, slice_keys), order_by, totals
        )
        return local_totals.selectExpr(
            *(f"`{column}`" for column in df.columns),
            *(f"_{name} - _own_{name} + {name} AS {name}" for name in totals),
            *(f"_{name}_overall AS {name}_overall" for name in totals),
        )


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, GroupWindows], DataFrame],
) -> DataFrame:
    """Apply ``transform``, which must process groups independently, choosing the window strategy by group size.

    Regular groups are shuffled once for all of its steps. Only groups with hot keys, if any, are sliced.
    """
    keys = list(keys)
    hot_keys = find_hot_keys(df, keys, HOT_GROUP_ROWS.of(df.sparkSession))
    if hot_keys is None:
        return transform(df.repartition(*keys), GroupWindows(keys))
    regular_result = transform(
        df.join(hot_keys, keys, "left_anti").repartition(*keys), GroupWindows(keys)
    )
    return regular_result.unionByName(
        transform(df.join(hot_keys, keys, "left_semi"), SlicedWindows(keys))
    )


def with_position(
    df: DataFrame, order_by: Order, output_col: str = "position"
) -> DataFrame:
    """Add a global row number, starting at 1."""
    return (
        SlicedWindows([])
        .with_running_totals(df, order_by, {output_col: F.lit(1)})
        .select(*df.columns, output_col)
    )


def top_n(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``position``. Each task emits only its local top ``n``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with their ``position``. Spark applies the rank limit before the shuffle."""
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)
