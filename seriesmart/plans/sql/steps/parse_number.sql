SELECT fetch_id, entry_no, value_text, value FROM $fetch_entries
