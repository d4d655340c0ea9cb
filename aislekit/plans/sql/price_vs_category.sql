SELECT product_id, category, price, median(price) OVER (PARTITION BY category) AS category_median,
       price / category_median AS price_ratio,
       (rank() OVER (PARTITION BY category ORDER BY price) - 1) / count(*) OVER (PARTITION BY category) AS cheaper_share
FROM products
WHERE category IS NOT NULL AND isfinite(price) AND price > 0
