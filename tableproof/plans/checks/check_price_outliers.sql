WITH prices AS (
    SELECT order_id, product_id, try_cast(round(unit_price * 100) AS BIGINT) AS price_cents
    FROM retail_order_items
    WHERE product_id IS NOT NULL AND price_cents IS NOT NULL AND abs(unit_price) < 1e9
), medians AS (
    SELECT product_id, list_sort(list(price_cents))[(count(*) + 1) // 2] AS median_cents
    FROM prices
    GROUP BY product_id
), spreads AS (
    SELECT product_id, median_cents,
           list_sort(list(abs(price_cents - median_cents)))[(count(*) + 1) // 2] AS mad_cents,
           count(*) AS product_rows
    FROM prices JOIN medians USING (product_id)
    GROUP BY product_id, median_cents
)
SELECT *
FROM prices JOIN spreads USING (product_id)
WHERE product_rows >= 10
  AND abs(price_cents - median_cents) > greatest(6 * mad_cents, abs(median_cents) / 2)
