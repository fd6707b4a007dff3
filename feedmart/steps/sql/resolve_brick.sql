SELECT src_seq, lpad(subgeoreg_1, 3, '0') AS brick_number, area_id, own_area_id IS NULL AS area_defaulted
FROM street_lines
