"""Centroids of polygons stored as arrays of rings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    get,
    lit,
    signum,
    transform,
    when,
    zip_with,
)

MIN_AREA = 1e-9


def _sum_moments(moments: Column) -> Column:
    zeros = array_repeat(lit(0.0), 3)
    return aggregate(
        moments, zeros, lambda acc, x: zip_with(acc, x, lambda a, b: a + b)
    )


def _signed_moments(points: Column) -> Column:
    """Return a ring's signed area and first moments in x and y, using fan triangulation from its first point."""
    apex = get(points, 0)

    def triangle_moments(vertex: Column, index: Column) -> Column:
        next_vertex = coalesce(get(points, index + 1), apex)
        area = (
            (vertex.x - apex.x) * (next_vertex.y - apex.y)
            - (next_vertex.x - apex.x) * (vertex.y - apex.y)
        ) / 2
        return array(
            area,
            *(
                area * (apex[axis] + vertex[axis] + next_vertex[axis]) / 3
                for axis in "xy"
            )
        )

    return _sum_moments(transform(points, triangle_moments))


def _orient_moments(ring: Column, moments: Column) -> Column:
    """Set the sign of the moments so that exterior rings add and holes subtract, regardless of winding order."""
    sign = signum(moments[0]) * when(ring.is_hole, -1).otherwise(1)
    return transform(moments, lambda moment: moment * sign)


def with_centroid(df: DataFrame, rings_col: str = "rings") -> DataFrame:
    """Replace the rings column with the ``latitude`` and ``longitude`` of the planar area centroid.

    A ring is ``struct<is_hole, points: array<struct<x, y>>>`` and need not be closed. A polygon
    with zero area has a null centroid. Rows are processed independently, without a shuffle.
    """
    ring_moments = transform(rings_col, lambda ring: _signed_moments(ring.points))
    df = df.withColumn(
        "_moments", _sum_moments(zip_with(rings_col, ring_moments, _orient_moments))
    )
    area, x_moment, y_moment = (col("_moments")[index] for index in range(3))
    area = when(area >= MIN_AREA, area)
    centroid = {"latitude": y_moment / area, "longitude": x_moment / area}
    return df.withColumns(centroid).drop(rings_col, "_moments")
