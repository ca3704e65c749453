"""Hilbert curve sharding, which lets a filter on any of several columns skip most files.

Each dimension is quantised into equal-frequency cells. The curve preserves locality, so a
contiguous range of rows in curve order spans a narrow range of every dimension.
The implementation uses only built-in column functions.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from claimsieve.operators.ordered import total, with_global_row_number
from claimsieve.operators.skew import LOSSLESS_JSON_OPTIONS
from claimsieve.session import materialize

BITS = 8
MAX_BITS = 12
MAX_SHARDS = 1_000_000


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    key: str = "doc_id",
    weight: str | None = None,
    bits: int = BITS,
) -> DataFrame:
    """Add `curve_index`, `shard` and `slot` columns, replacing any with the same names.

    Rows are sorted by curve index and `key`, then split into `num_shards` contiguous shards
    numbered from 0. Shard row counts differ by at most one. If `weight` names an integer column,
    such as a size, shards are balanced by weight instead: each shard's total differs from the mean
    by at most the largest weight. `slot` is the zero-based row position within a shard.

    Nulls sort first in each dimension. Weights that are null or below one count as one. Duplicate
    rows each get a slot, and ties keep their input order. The sort stays balanced across tasks even
    if all rows share a cell and key. `df` is scanned several times, so materialize it first.
    """
    if not (
        1 <= num_shards <= MAX_SHARDS
        and bits <= MAX_BITS
        and 1 <= bits * len(dimensions) <= 63
    ):
        raise ValueError(
            f"need 1 to {MAX_SHARDS} shards and 1 to {MAX_BITS} bits, 63 in all"
        )
    load = (F.greatest(weight, F.lit(1)) if weight else F.lit(1)).cast("long")
    row_count, total_load = df.agg(F.count("*"), F.sum(load)).first()

    axes = {f"axis_{i}": name for i, name in enumerate(dimensions)}
    boundaries = _compute_cell_boundaries(
        df.select(*dimensions).toDF(*axes), row_count, bits
    )
    cells = df.select(
        F.struct("*").alias("row"),
        F.col(key).alias("key"),
        load.alias("load"),
        *[F.lit(0).cast("long").alias(name) for name in ("curve_index", *boundaries)],
    )
    # Binary search the boundaries, resolving one bit of the cell index per projection.
    for step in (1 << bit for bit in reversed(range(bits))):
        for axis, lower_bounds in boundaries.items():
            in_upper_half = F.col("row")[axes[axis]] >= F.get(
                lower_bounds, F.col(axis) + step
            )
            cells = cells.withColumn(
                axis, F.col(axis) + F.when(in_upper_half, step).otherwise(0)
            )
    if boundaries:
        cells = with_curve_index(cells, list(boundaries), bits)
    # Add a tiebreaker for rows with the same cell and key. Materialize it to survive task retries.
    indexed = materialize(
        cells.drop(*boundaries).withColumn("tie", F.monotonically_increasing_id())
    )
    sort_keys = [F.col("curve_index"), F.col("key"), F.col("tie")]
    ranked = with_global_row_number(indexed, sort_keys, before=total(F.col("load")))
    return (
        _assign_shards_by_load(
            ranked, num_shards, total_load or 1, is_weighted=weight is not None
        )
        .select(
            F.col("row")
            .withField("curve_index", F.col("curve_index"))
            .withField("shard", F.col("shard"))
            .withField("slot", F.col("place") - F.col("first_place"))
            .alias("row")
        )
        .select("row.*")
    )


def with_curve_index(cells: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Add `curve_index`, the Hilbert index of the cell coordinates in the long columns `axes`.

    Implements the transform from Skilling, "Programming the Hilbert curve" (2004), which overwrites
    the axis columns. Each step is a separate projection, so Spark compiles it to straight-line
    code. Materialize the result before filtering or joining on the index, or the optimizer will
    inline all the steps.
    """
    first_axis = F.col(axes[0])
    for level in range(bits - 1, 0, -1):
        mask = (1 << level) - 1
        for axis in axes:
            is_reflected = F.getbit(axis, F.lit(level)) == 1
            swap_bits = first_axis.bitwiseXOR(F.col(axis)).bitwiseAND(mask)
            cells = cells.withColumns(
                {
                    axis: F.col(axis).bitwiseXOR(
                        F.when(is_reflected, 0).otherwise(swap_bits)
                    )
                }
                | {
                    axes[0]: first_axis.bitwiseXOR(
                        F.when(is_reflected, mask).otherwise(swap_bits)
                    )
                }
            )
    axis_bits = [
        F.getbit(axis, F.lit(level)) for level in range(bits) for axis in reversed(axes)
    ]
    shifted = [
        F.shiftleft(bit.cast("long"), position)
        for position, bit in enumerate(axis_bits)
    ]
    cells = cells.withColumn("curve_index", reduce(Column.bitwiseOR, shifted))
    # Decode the interleaved bits from Gray code to get the index.
    for shift in (1, 2, 4, 8, 16, 32):
        index = F.col("curve_index")
        cells = cells.withColumn(
            "curve_index", index.bitwiseXOR(F.shiftright(index, shift))
        )
    return cells


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new `path`, partitioned by shard. Large shards are split by slot range."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def compute_shard_ranges(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute shard pruning statistics: `row_count` and each dimension's `min_` and `max_`."""
    min_max_columns = [
        agg(name).alias(f"{agg.__name__}_{name}")
        for name in dimensions
        for agg in (F.min, F.max)
    ]
    return sharded.groupBy("shard").agg(
        F.count("*").alias("row_count"), *min_max_columns
    )


def _compute_cell_boundaries(
    df: DataFrame, row_count: int, bits: int
) -> dict[str, Column]:
    """Return a constant array of cell lower bounds for each column.

    A cell's lower bound is the smallest value in it or any later cell. Each value is assigned by
    the exact quantile of its midpoint rank, so a frequent value gets its own cell. All columns are
    counted and ranked together. Columns with no non-null values are omitted.
    """
    axis = F.explode(F.sequence(F.lit(0), F.lit(len(df.columns) - 1))).alias("axis")
    masked_columns = [
        F.when(F.col("axis") == i, F.col(name)).alias(name)
        for i, name in enumerate(df.columns)
    ]
    counts = materialize(df.select(axis, "*").groupBy("axis", *masked_columns).count())
    ranked = with_global_row_number(
        counts, [*map(F.col, ["axis", *df.columns])], before=total(F.col("count"))
    )
    midrank = (
        F.zeroifnull("before")
        - F.col("axis").cast("long") * row_count
        + F.col("count") / 2
    )
    cell_minimums = sorted(
        ranked.groupBy("axis", F.floor(midrank / max(row_count, 1) * (1 << bits)))
        .agg(F.to_json(F.min(F.struct(*df.columns)), LOSSLESS_JSON_OPTIONS))
        .collect()
    )
    boundaries: list[list[str]] = [[] for _ in df.columns]
    for axis_index, cell, value in cell_minimums:
        # Nulls stay in cell 0 and need no boundary.
        if value != "{}":
            boundaries[axis_index] += [value] * (cell + 1 - len(boundaries[axis_index]))
    return {
        name: F.from_json(
            F.lit(f"[{','.join(lower_bounds)}]"),
            ArrayType(df.schema),
            LOSSLESS_JSON_OPTIONS,
        )[name]
        for name, lower_bounds in zip(df.columns, boundaries)
        if lower_bounds
    }


def _assign_shards_by_load(
    ranked: DataFrame, num_shards: int, total_load: int, is_weighted: bool
) -> DataFrame:
    """Add `shard` from the cumulative load `before`, and `first_place`, its first row number."""
    shard_sql = (
        f"cast(coalesce(before, 0) AS decimal(20)) * {num_shards} div {total_load}"
    )
    sharded = ranked.withColumn("shard", F.expr(shard_sql).cast("int"))
    if not is_weighted:
        offset_sql = f"(cast(shard AS decimal(10)) * {total_load} + {num_shards - 1}) div {num_shards}"
        return sharded.withColumn("first_place", F.expr(offset_sql) + 1)
    sharded = materialize(sharded)
    # Safe to broadcast: one row per shard, so at most `MAX_SHARDS` rows.
    shard_starts = sharded.groupBy("shard").agg(F.min("place").alias("first_place"))
    return sharded.join(F.broadcast(shard_starts), "shard")
