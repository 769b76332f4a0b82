-- The rows of the seven attribute tables under the column names of the change feed.
SELECT 'house' AS entity, num AS record_key, owner_id, type_code, floors FROM house_records
UNION ALL BY NAME SELECT 'field' AS entity, num AS record_key, owner_id, type_code FROM field_records
UNION ALL BY NAME SELECT 'pond' AS entity, num AS record_key, owner_id, type_code FROM pond_records
UNION ALL BY NAME SELECT 'owner' AS entity, owner_id AS record_key, owner_name, members, phone, address FROM owners
UNION ALL BY NAME SELECT 'field_type' AS entity, type_code AS record_key, price, type_name FROM field_type
UNION ALL BY NAME SELECT 'pond_type' AS entity, type_code AS record_key, price, type_name FROM pond_type
UNION ALL BY NAME SELECT 'house_type' AS entity, type_code AS record_key, price, type_name FROM house_type
