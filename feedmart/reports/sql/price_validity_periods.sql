WITH marked AS (
    SELECT *, unit_price IS DISTINCT FROM lag(unit_price) OVER dates
        OR currency_id IS DISTINCT FROM lag(currency_id) OVER dates AS starts
    FROM item_price WHERE product_id IS NOT NULL AND effective_date IS NOT NULL
    WINDOW dates AS (PARTITION BY product_id ORDER BY effective_date)),
runs AS (
    SELECT product_id, run, unit_price, currency_id, min(effective_date) AS valid_from, count(*) AS price_rows
    FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY product_id ORDER BY effective_date) AS run FROM marked)
    GROUP BY ALL)
SELECT product_id, valid_from, lead(valid_from) OVER dates - 1 AS valid_to, unit_price, currency_id, price_rows,
    lag(unit_price) OVER dates AS previous_price
FROM runs WINDOW dates AS (PARTITION BY product_id ORDER BY valid_from)
