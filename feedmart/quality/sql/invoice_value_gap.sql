SELECT s.month, s.currency AS currency_code, count(*) AS lines, count(s.euro_value + s.net_value) AS compared_lines,
    coalesce(sum(s.euro_value) FILTER (s.net_value IS NOT NULL), 0) AS list_value,
    coalesce(sum(s.net_value) FILTER (s.euro_value IS NOT NULL), 0)::DECIMAL(38,7) AS invoiced_value,
    coalesce(sum(s.euro_value - s.net_value), 0) AS gap,
    count(*) FILTER (f.gross_value - f.discount <> f.net_value) AS unbalanced_lines
FROM street_lines s JOIN feed f USING (src_seq)
WHERE s.day IS NOT NULL
GROUP BY ALL
