SELECT src_seq, coalesce(length(d.lot) > 1, false) AS for_lot_master, coalesce(length(s.lot) > 2, false)
    AS for_lot_stock,
    coalesce(s.qty <> 0, false) AS for_product_stock
FROM data_lines d LEFT JOIN (SELECT * FROM staged_lines WHERE flow = 'CSTK') s USING (src_seq)
