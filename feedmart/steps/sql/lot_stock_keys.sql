SELECT src_seq, lot_code, as_at_date, target_id AS lot_id, 9999::BIGINT AS facility_id,
    if(xref_id IS NULL, 'LOT:' || lot_code, NULL) AS missing
FROM lot_nets LEFT JOIN lot_links ON source_key = lot_code WHERE is_last IS NULL
