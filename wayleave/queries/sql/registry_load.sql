WITH valid AS ${valid_changes},
offers AS (
    SELECT entity, left(record_key, key_limit) AS cut_key,
        greatest(
            length(rtrim(record_key, ' ')) - key_limit,
            length(rtrim(owner_id, ' ')) - 20, length(rtrim(type_code, ' ')) - 20,
            length(rtrim(owner_name, ' ')) - 10, length(rtrim(phone, ' ')) - 11,
            length(rtrim(address, ' ')) - 30, length(rtrim(type_name, ' ')) - 20
        ) <= 0 AS fits
    FROM (
        SELECT *, CASE WHEN entity = 'owner' THEN 18 WHEN ends_with(entity, '_type') THEN 20 ELSE 10 END AS key_limit
        FROM ${source_rows}
    )
    UNION ALL
    SELECT delivered.entity, valid.record_key, valid.record_key IS NOT NULL
    FROM ${delivered_changes} AS delivered LEFT JOIN valid USING (change_id)
    WHERE delivered.op = 'insert'
)
SELECT table_name, count(fits) AS offered, count(*) FILTER (NOT fits) AS invalid,
    count(*) FILTER (fits) - count(DISTINCT cut_key) FILTER (fits) AS duplicate,
    count(DISTINCT cut_key) FILTER (fits) AS loaded
FROM (VALUES
    ('owner', 'owners'), ('field', 'field_records'), ('pond', 'pond_records'), ('house', 'house_records'),
    ('field_type', 'field_type'), ('pond_type', 'pond_type'), ('house_type', 'house_type')
) AS listed(entity, table_name)
LEFT JOIN offers USING (entity)
GROUP BY table_name
