WITH labelled AS (
    SELECT
        *,
        unnest([format('Q{} {}', quarter(date_id), year(date_id)), year(date_id)::VARCHAR, 'all'])
            AS time_label
    FROM $signals
)
SELECT
    coalesce(commodity_category, 'unknown') AS commodity_category,
    coalesce(trade_direction, 'unknown') AS trade_direction,
    time_label,
    sum(value) AS total_value,
    count(*) AS row_count,
    count(DISTINCT series_id) AS series_count
FROM labelled
GROUP BY ALL
