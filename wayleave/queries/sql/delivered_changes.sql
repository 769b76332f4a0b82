-- Each change once, with the limit of its entity's key.
SELECT DISTINCT ON (change_id) * EXCLUDE (geom),
    CASE
        WHEN entity = 'owner' THEN 18
        WHEN entity IN ('field', 'pond', 'house', 'road') THEN 10
        WHEN entity IN ('field_type', 'pond_type', 'house_type') THEN 20
    END AS key_limit
FROM registry_changes
