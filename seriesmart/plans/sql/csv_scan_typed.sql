WITH checked AS (
    SELECT
        *,
        ragged
        OR try_cast(period AS DATE)::VARCHAR IS DISTINCT FROM period
        OR regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') IS FALSE AS is_bad
    FROM $csv_texts
    WHERE record_no > 0
)
SELECT
    file_id,
    record_no,
    if(is_bad, NULL, period)::DATE AS period,
    if(is_bad, NULL, series) AS series,
    if(is_bad, NULL, value)::DOUBLE AS value,
    if(is_bad, NULL, unit) AS unit,
    if(is_bad, NULL, source) AS source,
    if(is_bad, NULL, ingested_at) AS ingested_at,
    is_bad
FROM checked
