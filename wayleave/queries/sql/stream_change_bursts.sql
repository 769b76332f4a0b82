WITH paused AS (
    SELECT entity AS kind, record_key AS num, changed_at, if(op != 'delete', left(owner_id, 20), NULL) AS owner_id,
        epoch_us(changed_at) - lag(epoch_us(changed_at)) OVER timeline > 86400000000 AS opens
    FROM ${valid_changes}
    WHERE entity IN ('field', 'pond', 'house')
    WINDOW timeline AS (PARTITION BY entity, record_key ORDER BY changed_at)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY kind, num ORDER BY changed_at) AS burst FROM paused
)
SELECT kind, num, min(changed_at) AS first_at, max(changed_at) AS last_at,
    count(*) AS change_count, count(DISTINCT owner_id) AS owners
FROM numbered
GROUP BY kind, num, burst
HAVING count(*) >= 3
