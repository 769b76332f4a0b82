WITH states AS (
    SELECT entity AS kind, record_key AS num, changed_at AS valid_from,
        op != 'delete' AS held, if(op != 'delete', left(owner_id, 20), NULL) AS owner_id
    FROM ${valid_changes}
    QUALIFY change_id = max(change_id) OVER (PARTITION BY entity, record_key, changed_at)
    UNION ALL
    SELECT entity, record_key, NULL, true, owner_id FROM ${source_rows}
), turns AS (
    SELECT * FROM states
    WHERE kind IN ('field', 'pond', 'house')
    WINDOW timeline AS (PARTITION BY kind, num ORDER BY valid_from NULLS FIRST)
    QUALIFY held IS DISTINCT FROM lag(held) OVER timeline OR owner_id IS DISTINCT FROM lag(owner_id) OVER timeline
)
SELECT kind, num, (count(*) FILTER (held) OVER timeline)::INT AS version, owner_id,
    valid_from, lead(valid_from) OVER timeline AS valid_to
FROM turns
WINDOW timeline AS (PARTITION BY kind, num ORDER BY valid_from NULLS FIRST)
QUALIFY held
