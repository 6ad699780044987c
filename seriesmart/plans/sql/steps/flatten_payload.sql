SELECT fetch_id, entry_no, date_text, value_text FROM $fetch_entries
