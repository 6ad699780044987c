-- The records of files with a usable header, bound to the raw columns but still text.
SELECT
    file_id,
    record_no,
    len(fields) <> len(header) AS ragged,
    fields[list_position(header, 'period')] AS period,
    fields[list_position(header, 'series')] AS series,
    fields[list_position(header, 'value')] AS value,
    fields[list_position(header, 'unit')] AS unit,
    fields[list_position(header, 'source')] AS source,
    fields[list_position(header, 'ingested_at')] AS ingested_at
FROM $csv_lines
WHERE list_has_all(header, ['period', 'series', 'value', 'unit', 'source', 'ingested_at'])
