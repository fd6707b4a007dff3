WITH measured AS (
    SELECT src_seq, 'qty' AS measure, nordic_item_number, abs(qty)::DECIMAL(19,4) AS observed FROM data_lines
        WHERE is_street
    UNION ALL
    SELECT src_seq, 'price', nordic_item_number, list_price_purchase FROM data_lines WHERE is_street),
norms AS (
    SELECT nordic_item_number, measure, quantile_disc(observed, 0.5) AS typical
    FROM measured GROUP BY ALL HAVING count(observed) >= 20 AND typical > 0)
SELECT src_seq, measure, nordic_item_number, observed, typical
FROM measured JOIN norms USING (nordic_item_number, measure)
WHERE if(measure = 'qty', observed > 20 * typical, observed > 2 * typical OR observed < 0.5 * typical)
