WITH given AS ${source_rows}
SELECT record.entity AS kind, record.record_key AS num, holder.record_key AS owner_id,
    listed.record_key AS type_code, shape.gid
FROM given AS record
LEFT JOIN given AS holder ON holder.entity = 'owner' AND holder.record_key = record.owner_id
LEFT JOIN given AS listed ON listed.entity = record.entity || '_type' AND listed.record_key = record.type_code
LEFT JOIN ${current_shapes} AS shape ON shape.kind = record.entity AND shape.num = record.record_key
WHERE record.entity IN ('field', 'pond', 'house')
    AND (holder.record_key IS NULL OR listed.record_key IS NULL OR shape.gid IS NULL)
