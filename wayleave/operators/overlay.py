"""Compute overlay measures on patches collected into one row by a join or aggregation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, lit, when
from pyspark.sql.types import ArrayType

from wayleave.kernels.measures import (
    Area,
    Crossings,
    Measure,
    Meets,
    Outline,
    measure_batch,
)

__all__ = ["Area", "Crossings", "Meets", "Outline", "at_most", "overlay", "summed_area"]

_AREA_DECIMALS = 9
# Absolute (square metres) and relative tolerances, which together bound the error between two measurements of an area.
_NOISE, _NOISE_SHARE = 1e-4, 1e-8


def overlay(rows: DataFrame, window: Column, **measures: Measure) -> DataFrame:
    """Compute the measures within `window` and drop the layer columns they reference.

    A layer column holds either one patch or an array of patches, which is treated as their union:

        overlay(rows, cell_box(), left=Area("parcel", outside="corridor"))
    """
    layer_cols = list(
        dict.fromkeys(
            name for m in measures.values() for name in (*m.inside, *m.outside)
        )
    )
    passthrough_cols = [name for name in rows.columns if name not in layer_cols]
    column_types = {field.name: field.dataType for field in rows.schema}
    layer_arrays = [
        name if isinstance(column_types[name], ArrayType) else array(name).alias(name)
        for name in layer_cols
    ]
    output_fields = [
        f"`{name}` {column_types[name].simpleString()}" for name in passthrough_cols
    ]
    output_fields += [
        f"`{name}` {measure.sql_type}" for name, measure in measures.items()
    ]

    def measure_partition(batches):
        for batch in batches:
            yield from measure_batch(batch, layer_cols, passthrough_cols, measures)

    return rows.select(
        *passthrough_cols, *layer_arrays, window.alias("window")
    ).mapInArrow(measure_partition, ", ".join(output_fields))


def summed_area(area: Column | str) -> Column:
    """Sum per-cell areas, rounding off floating-point error that depends on summation order."""
    return F.round(coalesce(F.sum(area), lit(0.0)), _AREA_DECIMALS)


def at_most(area: Column, upper_bound: Column) -> Column:
    """Clamp `area` to `upper_bound` if the excess is within tolerance. A larger excess is kept so errors stay visible."""
    return when(
        (area - upper_bound).between(0, _NOISE + _NOISE_SHARE * upper_bound),
        upper_bound,
    ).otherwise(area)
