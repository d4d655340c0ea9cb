WITH prices AS (
    SELECT 'all' AS scope, NULL AS category, price FROM products WHERE isfinite(price)
    UNION ALL
    SELECT 'category', category, price FROM products WHERE isfinite(price) AND category IS NOT NULL
),
fenced AS (
    SELECT *, quantile_cont(price, 0.25) OVER box AS q1, quantile_cont(price, 0.5) OVER box AS median,
           quantile_cont(price, 0.75) OVER box AS q3,
           price < q1 - 1.5 * (q3 - q1) - 1e-9 AS too_low, price > q3 + 1.5 * (q3 - q1) + 1e-9 AS too_high
    FROM prices WINDOW box AS (PARTITION BY scope, category)
)
SELECT scope, category, count(*) AS price_count, q1, median, q3,
       min(price) FILTER (NOT too_low) AS low_whisker, max(price) FILTER (NOT too_high) AS high_whisker,
       count(*) FILTER (too_low) AS low_outliers, count(*) FILTER (too_high) AS high_outliers, max(price) AS max_price
FROM fenced
GROUP BY ALL
