SELECT src_seq, day, max(problem) FILTER (field = 'transaction_date') AS day_problem,
    expiry, max(problem) FILTER (field = 'expiry_date') AS expiry_problem
FROM data_lines JOIN date_problems USING (src_seq) GROUP BY ALL
