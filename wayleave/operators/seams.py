"""Group per-cell polygons into connected regions that may span any number of cells."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, monotonically_increasing_id

from wayleave.functions.geometry import edges, whole_area
from wayleave.kernels.outline import SLIVER_TOLERANCE
from wayleave.operators.components import label_components
from wayleave.operators.cover import Cover
from wayleave.operators.grid import CELL_KEY
from wayleave.operators.overlay import Outline
from wayleave.session import materialize


def find_connected_regions(cover: Cover) -> DataFrame:
    """Return the non-null `by` columns and the `area` of each connected region in the cover.

    Polygons in adjacent cells are connected if they share a segment of the boundary between the
    cells. A region's full geometry is never collected into one task.
    """
    cell_polygons = cover.dissolve(polygons=Outline("cover")).select(
        *cover.by, *CELL_KEY, explode("polygons").alias("rings")
    )
    polygons = materialize(
        cell_polygons.withColumn("polygon", monotonically_increasing_id())
    )
    boundary_edges = _find_cell_boundary_edges(polygons, cover.by, cover.cell_size)
    node_edges = boundary_edges.where("NOT beyond").withColumnsRenamed(
        {"polygon": "node", "span": "node_span"}
    )
    peer_edges = boundary_edges.where("beyond").withColumnsRenamed(
        {"polygon": "peer", "span": "peer_span"}
    )
    adjacent_pairs = node_edges.join(
        peer_edges.hint("merge"), [*cover.by, "seam"]
    ).where(
        f"least(node_span[1], peer_span[1]) - greatest(node_span[0], peer_span[0]) > {SLIVER_TOLERANCE}"
    )
    areas = polygons.select(
        *cover.by, "polygon", whole_area("array(rings)").alias("area")
    )
    labelled_df = label_components(areas, "polygon", adjacent_pairs, "portion")
    return (
        labelled_df.groupBy(*cover.by, "portion")
        .agg(F.sum("area").alias("area"))
        .drop("portion")
    )


def _find_cell_boundary_edges(
    polygons: DataFrame, group_cols: Sequence[str], cell_size: float
) -> DataFrame:
    """Return polygon edges on a cell boundary, with the boundary key, the side they lie on and the interval they cover."""

    def boundary_case_sql(axis: str, other_axis: str, offset: int) -> str:
        grid_line = f"(cell_{axis} + {offset})"
        return f"""
            WHEN greatest(abs(e.a{axis} - {grid_line} * {cell_size}D), abs(e.b{axis} - {grid_line} * {cell_size}D)) <= {SLIVER_TOLERANCE}
            THEN named_struct(
                'seam', named_struct('axis', '{axis}', 'line', {grid_line}, 'stretch', cell_{other_axis}),
                'beyond', {offset == 0},
                'span', sort_array(array(e.a{other_axis}, e.b{other_axis})))"""

    when_clauses = "".join(
        boundary_case_sql(axis, other_axis, offset)
        for axis, other_axis in ("xy", "yx")
        for offset in (0, 1)
    )
    return (
        polygons.select(
            *group_cols, *CELL_KEY, "polygon", explode(edges("rings")).alias("e")
        )
        .select(
            *group_cols, "polygon", expr(f"CASE {when_clauses} END").alias("contact")
        )
        .where("contact IS NOT NULL")
        .select(*group_cols, "polygon", "contact.*")
    )
