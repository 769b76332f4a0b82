SELECT layer, num, if(num IS NULL, 'null_key', 'repeated_key') AS rule, count(*) AS row_count,
    min(gid) AS first_gid, max(gid) AS last_gid, count(DISTINCT polygons) FILTER (defect IS NULL) AS versions
FROM ${layer_rows}
GROUP BY layer, num
HAVING num IS NULL OR count(*) > 1
