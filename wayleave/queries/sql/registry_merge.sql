WITH winners AS (
    SELECT *, entity IN ('field', 'pond', 'house') AS is_record, ends_with(entity, '_type') AS is_price
    FROM ${valid_changes}
    WHERE is_last AND entity != 'road'
)
SELECT entity, record_key,
    if(is_record, left(owner_id, 20), NULL) AS owner_id,
    if(is_record, left(type_code, 20), NULL) AS type_code,
    if(entity = 'house', floors, NULL)::INT AS floors,
    if(entity = 'owner', left(owner_name, 10), NULL) AS owner_name,
    if(entity = 'owner', members, NULL)::INT AS members,
    if(entity = 'owner', left(phone, 11), NULL) AS phone,
    if(entity = 'owner', left(address, 30), NULL) AS address,
    if(is_price, price, NULL)::INT AS price,
    if(is_price, left(type_name, 20), NULL) AS type_name,
    change_id
FROM winners
WHERE op != 'delete'
UNION ALL BY NAME
SELECT * FROM ${source_rows} ANTI JOIN winners USING (entity, record_key)
