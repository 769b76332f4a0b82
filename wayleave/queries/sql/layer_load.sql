SELECT layer, gid, num,
    CASE
        WHEN defect IS NOT NULL THEN defect
        WHEN layer = 'road' THEN if(width >= 2, 'loaded', 'no_width')
        WHEN num IS NULL THEN 'null_num'
        WHEN gid < max(gid) FILTER (defect IS NULL) OVER (PARTITION BY layer, num) THEN 'superseded'
        ELSE 'loaded'
    END AS status
FROM ${layer_rows}
