SELECT
    series_id,
    coalesce(staged_rows, 0) AS row_count,
    coalesce(codes, 0) AS code_count,
    coalesce(described, false) AS is_described,
    CASE
        WHEN row_count = 0 THEN 'not_observed'
        WHEN NOT is_described THEN 'not_described'
        WHEN code_count = 0 THEN 'not_catalogued'
        ELSE 'ok'
    END AS status
FROM (SELECT series_id, count(*) AS staged_rows FROM $staged GROUP BY ALL)
FULL JOIN (SELECT series AS series_id, count(*) AS codes FROM series_catalogue GROUP BY ALL)
    USING (series_id)
FULL JOIN (SELECT series AS series_id, true AS described FROM series_attributes) USING (series_id)
