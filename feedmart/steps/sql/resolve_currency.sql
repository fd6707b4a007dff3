SELECT src_seq, currency, currency_id, own_currency_id IS NULL AS currency_defaulted
FROM data_lines JOIN line_dimensions USING (src_seq) WHERE is_street OR is_consignment
