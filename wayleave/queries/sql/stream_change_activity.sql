SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_day, entity,
    count(*) FILTER (op = 'insert') AS inserts,
    count(*) FILTER (op = 'update') AS updates,
    count(*) FILTER (op = 'delete') AS deletes,
    count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 86400000000) AS late
FROM ${valid_changes}
GROUP BY ALL
