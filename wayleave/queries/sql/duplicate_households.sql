WITH RECURSIVE named AS (
    SELECT owner_id, nullif(lower(trim(owner_name, ' ')), '') AS name,
        nullif(phone, '') AS phone, nullif(address, '') AS address
    FROM owners
), links AS (
    SELECT a.owner_id, b.owner_id AS other
    FROM named AS a JOIN named AS b ON a.name = b.name
    WHERE a.phone = b.phone OR a.address = b.address
), reachable AS (
    SELECT owner_id, other FROM links
    UNION
    SELECT reachable.owner_id, links.other FROM reachable JOIN links ON links.owner_id = reachable.other
)
SELECT owner_id, min(other) AS household_id, count(*) AS entry_count
FROM reachable
GROUP BY owner_id
HAVING count(*) > 1
