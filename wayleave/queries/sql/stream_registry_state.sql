SELECT entity, record_key, change_id, changed_at, op, count(*) OVER (PARTITION BY entity, record_key) AS change_count
FROM ${valid_changes}
QUALIFY is_last
