-- Runs of missing offsets between two records of the same topic and partition.
SELECT topic, partition, "offset" + 1 AS first_offset, following - 1 AS last_offset, following - "offset" - 1 AS lost_count,
       timestamp AS seen_before, seen_after
FROM (
    SELECT *, lead("offset") OVER w AS following, lead(timestamp) OVER w AS seen_after
    FROM trade_arrivals
    WINDOW w AS (PARTITION BY topic, partition ORDER BY "offset", timestamp)
)
WHERE following > "offset" + 1
