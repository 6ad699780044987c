SELECT replace(measure, 'missing_', '') AS column_name, missing_count
FROM (UNPIVOT $raw_profile ON COLUMNS('missing_.*') INTO NAME measure VALUE missing_count)
