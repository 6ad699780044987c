SELECT
    period AS date_id,
    extract(year FROM period) AS year,
    extract(month FROM period) AS month_num,
    left(monthname(period), 3) AS month_name,
    extract(quarter FROM period) AS quarter,
    format('Q{} {}', quarter, year) AS quarter_label,
    (
        SELECT arg_min(label, cutoff)
        -- The economic regimes, each with the first day that no longer belongs to it.
        FROM (
            VALUES
                ('pre_covid', DATE '2020-03-01'),
                ('covid_disruption', DATE '2021-01-01'),
                ('brexit_transition', DATE '2021-07-01'),
                ('post_brexit_adjustment', DATE '2022-06-01'),
                ('energy_crisis', DATE '2023-01-01'),
                ('stabilisation', DATE 'infinity')
        ) AS regimes (label, cutoff)
        WHERE period < cutoff
    ) AS period_label
FROM (SELECT DISTINCT period FROM $staged)
