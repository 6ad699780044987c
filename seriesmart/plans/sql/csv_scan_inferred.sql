WITH cells AS (
    SELECT
        file_id,
        record_no,
        generate_subscripts(fields, 1)::INTEGER AS column_no,
        unnest(header) AS column_name,
        unnest(fields) AS field
    FROM $csv_lines
    WHERE len(fields) = len(header)
),
filled AS (
    SELECT
        *,
        if(record_no > 0, field, NULL) AS cell,
        coalesce(try_cast(left(cell, 10) AS DATE)::VARCHAR, '') = left(cell, 10) AS has_date
    FROM cells
)
SELECT
    file_id,
    column_no,
    column_name,
    CASE
        WHEN bool_and(regexp_full_match(cell, '[+-]?\d{1,18}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'))
            THEN 'double'
        WHEN bool_and(has_date AND length(cell) = 10) THEN 'date'
        WHEN bool_and(
            has_date AND regexp_full_match(cell, '.{10}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?')
        ) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(cell) AS filled_count
FROM filled
GROUP BY file_id, column_no, column_name
