SELECT
    table_name,
    row_count,
    column_count,
    row_count AS exported_rows,
    (SELECT bool_and(passed) FROM $quality_report) AS checks_passed
FROM $table_sizes
