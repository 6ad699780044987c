SELECT column_name, written, trim(written, ' ') AS trimmed, count(*) AS row_count
FROM (
    SELECT
        unnest(['series', 'unit', 'source']) AS column_name,
        unnest([series, unit, source]) AS written
    FROM raw_trade
)
WHERE written <> trim(written, ' ')
GROUP BY column_name, written
