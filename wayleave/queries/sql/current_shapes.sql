-- The well-formed row with the highest gid for each kind and number.
SELECT layer AS kind, num, gid, polygons
FROM ${layer_rows}
WHERE layer != 'road' AND num IS NOT NULL AND defect IS NULL
QUALIFY gid = max(gid) OVER (PARTITION BY layer, num)
