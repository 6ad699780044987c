SELECT fetch_id, entry_no, date_text, period FROM $fetch_entries
