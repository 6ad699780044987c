-- Every fetch with its months elements, if it is usable.
WITH parsed AS (
    SELECT
        * EXCLUDE (body),
        coalesce(http_status >= 400, true) AS failed,
        CASE WHEN json_valid(body) THEN body::JSON END AS document,
        row_number() OVER (PARTITION BY code ORDER BY fetched_at DESC, fetch_id DESC) = 1 AS is_last
    FROM api_payloads
)
SELECT
    * EXCLUDE (document),
    json_type(document) IS DISTINCT FROM 'OBJECT' AS malformed,
    CASE
        WHEN NOT failed AND json_type(document, '/months') = 'ARRAY'
        THEN json_extract(document, '/months')::JSON[]
    END AS entries
FROM parsed
