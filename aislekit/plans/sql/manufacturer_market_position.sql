WITH used AS (
    SELECT category, lower(trim(manufacturer, ' ')) AS manufacturer, price FROM products
    WHERE category IS NOT NULL AND trim(manufacturer, ' ') <> ''
)
SELECT category, manufacturer, count(*) AS product_count,
       count(*) / sum(count(*)) OVER (PARTITION BY category) AS category_share,
       rank() OVER (PARTITION BY category ORDER BY count(*) DESC) AS category_rank,
       median(price) FILTER (isfinite(price) AND price > 0) AS median_price
FROM used
GROUP BY category, manufacturer
