WITH RECURSIVE uses AS (SELECT DISTINCT user_name, source_ip_address FROM calls WHERE user_name <> ''),
personal AS (
    SELECT * FROM uses WHERE source_ip_address <> '' QUALIFY count(*) OVER (PARTITION BY source_ip_address) <= 5
),
links AS (
    SELECT DISTINCT one.user_name AS here, other.user_name AS there
    FROM personal AS one JOIN personal AS other USING (source_ip_address)
),
reach AS (
    SELECT user_name, user_name AS member FROM uses
    UNION
    SELECT user_name, there FROM reach JOIN links ON here = member
)
SELECT user_name, min(member) AS group_name, count(DISTINCT member) AS group_size FROM reach GROUP BY ALL
