WITH changes AS ${delivered_changes},
written AS (
    -- A null limit marks a whole number.
    SELECT change_id, column_name, text, max_length
    FROM changes, LATERAL (VALUES
        ('owner_id', owner_id, 20, entity IN ('field', 'pond', 'house')),
        ('type_code', type_code, 20, entity IN ('field', 'pond', 'house')),
        ('floors', floors, NULL, entity = 'house'),
        ('owner_name', owner_name, 10, entity = 'owner'),
        ('members', members, NULL, entity = 'owner'),
        ('phone', phone, 11, entity = 'owner'),
        ('address', address, 30, entity = 'owner'),
        ('price', price, NULL, entity IN ('field_type', 'pond_type', 'house_type')),
        ('type_name', type_name, 20, entity IN ('field_type', 'pond_type', 'house_type')),
        ('width', width, NULL, entity = 'road')
    ) AS cell(column_name, text, max_length, applies)
    WHERE applies AND op IN ('insert', 'update') AND text IS NOT NULL
)
SELECT change_id, column_name, 'missing' AS rule, NULL::VARCHAR AS bad_value
FROM changes, LATERAL (VALUES
    ('entity', entity IS NULL), ('op', op IS NULL),
    ('changed_at', changed_at IS NULL), ('record_key', record_key IS NULL)
) AS required(column_name, is_missing)
WHERE is_missing
UNION ALL SELECT change_id, 'entity', 'unknown', entity FROM changes WHERE entity IS NOT NULL AND key_limit IS NULL
UNION ALL SELECT change_id, 'op', 'unknown', op FROM changes WHERE op NOT IN ('insert', 'update', 'delete')
UNION ALL
SELECT change_id, 'record_key', 'too_long', record_key FROM changes WHERE length(rtrim(record_key, ' ')) > key_limit
UNION ALL SELECT change_id, column_name, 'too_long', text FROM written WHERE length(rtrim(text, ' ')) > max_length
UNION ALL
SELECT change_id, column_name, 'not_int', text
FROM written
WHERE max_length IS NULL AND NOT (regexp_full_match(text, '-?[0-9]+') AND try_cast(text AS INT) IS NOT NULL)
