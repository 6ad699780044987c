SELECT * EXCLUDE (all_passed) FROM $quality_report WHERE check_name = 'fact_row_count'
