SELECT
    series_id,
    count(*) AS row_count,
    row_count = 72 AS passed,
    count(DISTINCT date_id) AS month_count,
    72 - count(DISTINCT date_id) FILTER (year(date_id) BETWEEN 2019 AND 2024) AS missing_months,
    passed AND missing_months > 0 AS hidden_gap
FROM $staged
GROUP BY series_id
