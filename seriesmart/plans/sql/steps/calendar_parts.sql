SELECT date_id, year, month_num, quarter FROM $dim_date
