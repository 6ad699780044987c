-- The non-empty lines of the delivered files, split into fields, beside their file's header.
WITH files AS (
    SELECT
        file_id,
        list_filter(regexp_split_to_array(csv_text, '\r?\n'), lambda x: x <> '') AS lines
    FROM csv_files
),
numbered AS (
    SELECT file_id, generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) AS line FROM files
),
split AS (
    SELECT
        file_id,
        record_no,
        list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda x: nullif(
                if(regexp_full_match(x, '"([^"]|"")*"'), replace(x[2:-2], '""', '"'), x), ''
            )
        ) AS fields
    FROM numbered
)
SELECT *, first(fields) OVER (PARTITION BY file_id ORDER BY record_no) AS header FROM split
