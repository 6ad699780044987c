SELECT
    series_id,
    date_id,
    merged.value,
    merged.ingested_at,
    CASE
        WHEN stored.value IS NULL THEN 'inserted'
        WHEN stored.value = merged.value
            AND stored.ingested_at IS NOT DISTINCT FROM merged.ingested_at THEN 'kept'
        ELSE 'updated'
    END AS action
FROM $updated_panel AS merged
LEFT JOIN $panel AS stored USING (series_id, date_id)
