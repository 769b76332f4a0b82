-- Each valid change once, its key cut to fit, with whether it is the last one to that key.
SELECT * REPLACE (left(record_key, key_limit) AS record_key),
    row_number() OVER (
        PARTITION BY entity, left(record_key, key_limit) ORDER BY changed_at DESC, change_id DESC
    ) = 1 AS is_last
FROM ${delivered_changes}
WHERE change_id NOT IN (SELECT change_id FROM ${change_violations})
