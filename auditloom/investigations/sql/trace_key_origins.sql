WITH RECURSIVE parents AS (SELECT issued_key AS access_key_id, min(caller) AS parent_key FROM key_links GROUP BY ALL),
chains AS (
    SELECT access_key_id, parent_key AS origin_key, 1 AS chain_depth
    FROM parents WHERE parent_key NOT IN (SELECT access_key_id FROM parents)
    UNION ALL
    SELECT parents.access_key_id, origin_key, chain_depth + 1
    FROM chains JOIN parents ON parents.parent_key = chains.access_key_id
)
SELECT * FROM parents LEFT JOIN chains USING (access_key_id)
