-- The months elements of all usable fetches, as text and typed.
WITH elements AS (
    SELECT
        * EXCLUDE (entries),
        generate_subscripts(entries, 1)::INTEGER AS entry_no,
        unnest(entries) AS entry
    FROM $fetch_documents
),
texts AS (
    SELECT *, entry ->> 'date' AS date_text, entry ->> 'value' AS value_text FROM elements
)
SELECT
    *,
    CASE
        WHEN regexp_full_match(date_text, '\d{4} [A-Za-z]{3}')
        THEN try_strptime(date_text, '%Y %b')::DATE
    END AS period,
    CASE
        WHEN regexp_full_match(value_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN value_text::DOUBLE
    END AS value
FROM texts
