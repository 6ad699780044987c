SELECT date_id, month_name FROM $dim_date
