WITH sizes AS (
    SELECT count(*) AS row_count, count(*) - count(value) AS null_count
    FROM $staged
    GROUP BY series_id
),
checks (check_name, observed, expected) AS (
    SELECT 'no_null_values', coalesce(sum(null_count), 0)::BIGINT, 0 FROM sizes
    UNION ALL
    SELECT 'series_row_count', count(*), 0 FROM sizes WHERE row_count <> 72
    UNION ALL
    SELECT
        'fact_row_count',
        coalesce(sum(row_count), 0)::BIGINT,
        (SELECT 72 * count(*) FROM series_attributes)
    FROM sizes
)
SELECT *, observed = expected AS passed, bool_and(observed = expected) OVER () AS all_passed
FROM checks
