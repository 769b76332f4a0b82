WITH merged AS ${registry_merge}
SELECT record.entity AS kind, record.record_key AS num,
    holder.record_key IS NULL AS no_owner, listed.record_key IS NULL AS no_type, shape.gid IS NULL AS no_shape
FROM merged AS record
LEFT JOIN merged AS holder ON holder.entity = 'owner' AND holder.record_key = record.owner_id
LEFT JOIN merged AS listed ON listed.entity = record.entity || '_type' AND listed.record_key = record.type_code
LEFT JOIN ${current_shapes} AS shape ON shape.kind = record.entity AND shape.num = record.record_key
WHERE record.entity IN ('field', 'pond', 'house') AND (no_owner OR no_type OR no_shape)
