SELECT file_date, count(*) FILTER (delay IS NULL) AS undated_lines, count(*) FILTER (delay < 0) AS early_lines,
    count(*) FILTER (delay = 0) AS on_time_lines, count(*) FILTER (delay > 0) AS late_lines,
    count(DISTINCT day) FILTER (delay > 0) AS reopened_days, max(delay) FILTER (delay > 0) AS max_delay,
    quantile_disc(delay, 0.5) FILTER (delay > 0) AS median_delay
FROM (SELECT file_date, day, (file_date - day)::INT AS delay FROM data_lines)
GROUP BY file_date
