SELECT date_id, quarter_label FROM $dim_date
