SELECT source_system, target_table, source_key, count(*) FILTER (usable) AS usable_rows,
    count(DISTINCT target_id) FILTER (usable) AS targets, count(*) FILTER (usable AND target_id IS NULL)
        AS null_targets,
    count(*) FILTER (hold_flag = 'H') AS holds, first(target_id ORDER BY xref_id) FILTER (usable) AS chosen_target_id
FROM (SELECT *, hold_flag IN ('V', 'L') AS usable FROM xref_rows)
GROUP BY ALL HAVING targets > 1 OR null_targets > 0 OR holds > 1 OR holds > 0 AND usable_rows > 0
