SELECT date_id, period_label FROM $dim_date
