"""Group near-duplicate trip records that a meter resent with slightly different timestamps.

Two records are linked if all their non-timestamp fields match and both timestamps are within a
tolerance of a few seconds. Grouping is transitive, so links can form chains of any length.

A grid avoids pairwise comparisons. Pickup time (``x``) and dropoff time (``y``) are bucketed into square
cells as wide as the tolerance; ``dx`` and ``dy`` are a record's offsets within its cell, in microseconds.
All records in a cell are linked. A record links to one in the next cell along an axis if the latter's
offset on that axis is no greater than its own. The groups are the connected components of the cells.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripsieve.functions import clock
from tripsieve.operators.cleaning import deduplicate_trips
from tripsieve.operators.components import connected_components
from tripsieve.operators.joins import filter_by_keys
from tripsieve.operators.reshape import explode_records
from tripsieve.operators.rules import drop_incomplete
from tripsieve.schema import CORE_COLUMNS, DROPOFF, METER_COLUMNS, PICKUP
from tripsieve.sources.scratch import materialize

_CELL_KEYS = ["x", "y", *METER_COLUMNS]
_BORDER_KEYS = [*_CELL_KEYS, "step_x", "step_y"]

# Links are symmetric, so only half of a cell's neighbours need to be checked.
_NEIGHBOUR_STEPS = ((1, 0), (0, 1), (1, 1), (1, -1))
_CELLS_PER_SLOT = 3


def retry_groups(raw_trips: DataFrame, tolerance_sec: int = 5) -> DataFrame:
    """Return the earliest record, ``member_count`` and ``last_pickup`` for each group of two or more records."""
    cell_width = tolerance_sec * clock.MICROS_PER_SECOND
    records = deduplicate_trips(
        _filter_link_candidates(drop_incomplete(raw_trips), tolerance_sec)
    )
    records = materialize(_assign_grid_cells(records, tolerance_sec), "retries")
    cells = materialize(_compute_cell_bounds(records, cell_width), "cells")

    borders = materialize(_find_candidate_borders(cells, cell_width), "borders")
    linked_borders = (
        borders.where("is_certain")
        .select(_BORDER_KEYS)
        .union(_resolve_corner_links(borders.where("NOT is_certain"), records))
    )
    edges = (
        linked_borders.withColumn("node", F.struct(*_CELL_KEYS))
        .withColumns(_shift_cell_coordinates(1))
        .withColumn("other", F.struct(*_CELL_KEYS))
    )
    roots = connected_components(edges.select("node", "other")).select("node.*", "root")

    duplicate_cells = cells.join(roots, _CELL_KEYS, "left").where(
        F.col("root").isNotNull() | (F.col("records") > 1)
    )
    first_dx, first_dy = _unpack_offsets(F.col("earliest"), cell_width)
    first_timestamps = F.struct(
        _grid_to_timestamp("x", first_dx, cell_width).alias(PICKUP),
        _grid_to_timestamp("y", first_dy, cell_width).alias(DROPOFF),
    )
    groups = duplicate_cells.groupBy(
        F.coalesce("root.x", "x"), F.coalesce("root.y", "y"), *METER_COLUMNS
    ).agg(
        F.min(first_timestamps).alias("first"),
        F.sum("records").alias("member_count"),
        F.max(_grid_to_timestamp("x", F.col("outline.max_dx"), cell_width)).alias(
            "last_pickup"
        ),
    )
    return groups.select("*", "first.*").select(
        *CORE_COLUMNS, "member_count", "last_pickup"
    )


def _filter_link_candidates(rows: DataFrame, tolerance_sec: int) -> DataFrame:
    """Filter out nearly all records that cannot be linked. A record may appear twice in the result.

    Each record is assigned to its pickup time slot, and also to the next slot if it could link to a record
    there. Linked records always share a slot, so slots with a single distinct record are dropped. Exact
    duplicates are combined map-side before both shuffles.
    """
    x = clock.period_number(F.col(PICKUP), tolerance_sec)
    slots = F.sequence(
        clock.floor_div(x, _CELLS_PER_SLOT), clock.floor_div(x + 1, _CELLS_PER_SLOT)
    )

    def assign_slots(df: DataFrame) -> DataFrame:
        return df.withColumn("slot", F.explode(slots)).withColumn(
            "slot", F.xxhash64(*METER_COLUMNS, "slot")
        )

    timestamps_differ = (F.min(PICKUP) != F.max(PICKUP)) | (
        F.min(DROPOFF) != F.max(DROPOFF)
    )
    candidate_slots = (
        assign_slots(rows)
        .groupBy("slot")
        .agg(timestamps_differ.alias("is_mixed"))
        .where("is_mixed")
        .select("slot")
    )
    return filter_by_keys(
        assign_slots(deduplicate_trips(rows)),
        candidate_slots,
        ["slot"],
        F.struct(PICKUP, DROPOFF),
    )


def _assign_grid_cells(records: DataFrame, tolerance_sec: int) -> DataFrame:
    timestamps = {"x": F.col(PICKUP), "y": F.col(DROPOFF)}
    cell_width = tolerance_sec * clock.MICROS_PER_SECOND
    return records.select(
        *(
            clock.period_number(timestamp, tolerance_sec).alias(axis)
            for axis, timestamp in timestamps.items()
        ),
        *METER_COLUMNS,
        *(
            F.pmod(clock.epoch_micros(timestamp), cell_width).alias(f"d{axis}")
            for axis, timestamp in timestamps.items()
        ),
    )


def _grid_to_timestamp(axis: str, offset: Column, cell_width: int) -> Column:
    return clock.from_epoch_micros(F.col(axis) * cell_width + offset)


def _unpack_offsets(packed_offsets: Column, cell_width: int) -> tuple[Column, Column]:
    """Unpack ``dx`` and ``dy``, which are encoded as one integer so that aggregates keep them together."""
    return clock.floor_div(packed_offsets, cell_width), packed_offsets % cell_width


def _shift_cell_coordinates(steps: int | Column) -> dict[str, Column]:
    return {axis: F.col(axis) + F.col(f"step_{axis}") * steps for axis in "xy"}


def _compute_cell_bounds(records: DataFrame, cell_width: int) -> DataFrame:
    """Compute the bounding box of each cell's records and find the record nearest to each corner."""
    dx, dy = F.col("dx"), F.col("dy")
    packed_offsets = dx * cell_width + dy
    bounds = F.struct(
        F.min(dx).alias("min_dx"),
        F.max(dx).alias("max_dx"),
        F.min(dy).alias("min_dy"),
        F.max(dy).alias("max_dy"),
        F.min_by(packed_offsets, dx + dy).alias("lower_left"),
        F.max_by(packed_offsets, dx + dy).alias("upper_right"),
        F.min_by(packed_offsets, dx - dy).alias("upper_left"),
        F.max_by(packed_offsets, dx - dy).alias("lower_right"),
    )
    return records.groupBy(_CELL_KEYS).agg(
        F.count("*").alias("records"),
        F.min(packed_offsets).alias("earliest"),
        bounds.alias("outline"),
    )


def _find_candidate_borders(cells: DataFrame, cell_width: int) -> DataFrame:
    """Find pairs of adjacent cells whose bounding boxes are within tolerance of each other.

    For cells that share an edge, this guarantees a link. For diagonal neighbours, ``is_certain`` is true
    only if the two records nearest to the shared corner are within tolerance.
    """
    step_x, step_y = F.col("step_x"), F.col("step_y")

    def select_by_direction(up_column: str, down_column: str) -> Column:
        return F.when(step_y > 0, F.col(up_column)).otherwise(F.col(down_column))

    def is_within_tolerance(
        source: tuple[Column, Column], target: tuple[Column, Column]
    ) -> Column:
        return (step_x * (target[0] - source[0]) <= 0) & (
            step_y * (target[1] - source[1]) <= 0
        )

    bounds_within_tolerance = is_within_tolerance(
        (F.col("own.max_dx"), select_by_direction("own.max_dy", "own.min_dy")),
        (
            F.col("outline.min_dx"),
            select_by_direction("outline.min_dy", "outline.max_dy"),
        ),
    )
    corners_within_tolerance = is_within_tolerance(
        _unpack_offsets(
            select_by_direction("own.upper_right", "own.lower_right"), cell_width
        ),
        _unpack_offsets(
            select_by_direction("outline.lower_left", "outline.upper_left"), cell_width
        ),
    )
    steps = explode_records(
        {"step_x": F.lit(x), "step_y": F.lit(y)} for x, y in _NEIGHBOUR_STEPS
    )
    shifted_cells = cells.select(
        *_CELL_KEYS, F.col("outline").alias("own"), steps
    ).withColumns(_shift_cell_coordinates(1))
    borders = (
        shifted_cells.join(cells, _CELL_KEYS)
        .where(bounds_within_tolerance)
        .withColumns(_shift_cell_coordinates(-1))
    )
    return borders.select(
        *_BORDER_KEYS,
        ((step_x * step_y == 0) | corners_within_tolerance).alias("is_certain"),
    )


def _resolve_corner_links(corners: DataFrame, records: DataFrame) -> DataFrame:
    """Resolve the few remaining diagonal candidates with a running minimum.

    Each window partition has at most one row per microsecond of cell width.
    """
    sides = corners.select(
        F.struct(*_BORDER_KEYS).alias("border"),
        "*",
        F.explode(F.lit([0, 1])).alias("side"),
    )
    signed_dy = F.col("step_y") * F.col("dy")
    offsets = (
        records.join(
            sides.withColumns(_shift_cell_coordinates(F.col("side"))), _CELL_KEYS
        )
        .groupBy("border", "dx")
        .agg(
            F.max(F.when(F.col("side") == 0, signed_dy)).alias("own"),
            F.min(F.when(F.col("side") == 1, signed_dy)).alias("other"),
        )
    )
    running_min = F.min("other").over(Window.partitionBy("border").orderBy("dx"))
    return (
        offsets.withColumn("nearest", running_min)
        .where(F.col("nearest") <= F.col("own"))
        .select("border.*")
        .distinct()
    )
