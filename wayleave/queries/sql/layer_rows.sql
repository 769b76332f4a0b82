-- Every row of the four layers with the first defect of its geometry. A road's lines stand as one polygon.
WITH stacked AS (
    SELECT 'field' AS layer, gid, num, geom IS NULL AS no_geom, geom.srid, geom.polygons, NULL AS width FROM field_geom
    UNION ALL SELECT 'pond', gid, num, geom IS NULL, geom.srid, geom.polygons, NULL FROM pond_geom
    UNION ALL SELECT 'house', gid, num, geom IS NULL, geom.srid, geom.polygons, NULL FROM house_geom
    UNION ALL SELECT 'road', gid, num, geom IS NULL, geom.srid, [geom.lines], width FROM road
)
SELECT layer, gid, num, polygons, width,
    CASE
        WHEN no_geom THEN 'null_geom'
        WHEN srid IS DISTINCT FROM 32618 THEN 'wrong_srid'
        WHEN coalesce(len(polygons), 0) = 0
            OR list_min([coalesce(len(rings), 0) FOR rings IN polygons]) = 0
            OR list_min([coalesce(len(ring), 0) FOR ring IN flatten(polygons)]) = 0 THEN 'empty'
        WHEN false IN [coalesce(isfinite(p.x) AND isfinite(p.y), false) FOR p IN flatten(flatten(polygons))]
            THEN 'bad_point'
        WHEN list_min([len(ring) FOR ring IN flatten(polygons)]) < if(layer = 'road', 2, 4) THEN 'too_few_points'
        WHEN layer != 'road' AND false IN [ring[1] = ring[-1] FOR ring IN flatten(polygons)] THEN 'open_ring'
    END AS defect
FROM stacked
