WITH polygons AS (
    SELECT kind, num, gid, unnest(polygons) AS rings FROM ${current_shapes}
), rings AS (
    SELECT kind, num, gid, unnest(rings) AS r, generate_subscripts(rings, 1) > 1 AS is_hole FROM polygons
)
SELECT kind, num, gid, count_if(NOT is_hole)::INT AS polygons, count_if(is_hole)::INT AS holes,
    sum(if(is_hole, -1, 1) * abs(list_sum([
        (r[i].x - r[1].x) * (r[i + 1].y - r[1].y) - (r[i + 1].x - r[1].x) * (r[i].y - r[1].y) FOR i IN range(1, len(r))
    ])) / 2) AS area,
    sum(list_sum([sqrt((r[i + 1].x - r[i].x) ^ 2 + (r[i + 1].y - r[i].y) ^ 2) FOR i IN range(1, len(r))])) AS perimeter
FROM rings
GROUP BY kind, num, gid
