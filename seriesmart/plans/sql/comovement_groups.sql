WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([series_a, series_b]) AS here, unnest([series_b, series_a]) AS there
    FROM $series_correlation
    WHERE correlation >= 0.7
),
reachable (series_id, other) AS (
    SELECT DISTINCT series_id, series_id FROM $staged
    UNION
    SELECT series_id, there FROM reachable JOIN links ON here = other
)
SELECT series_id, min(other) AS group_id, count(*) OVER (PARTITION BY min(other)) AS group_size
FROM reachable
GROUP BY series_id
