WITH priced AS (
    SELECT product_id, nullif(lower(trim(manufacturer, ' ')), '') AS maker,
           CASE WHEN isfinite(price) AND price > 0 THEN price END AS own
    FROM products
),
makers AS (SELECT maker, median(own) AS typical FROM priced GROUP BY maker)
SELECT product_id, coalesce(own, typical, (SELECT median(own) FROM priced)) AS price_filled,
       CASE WHEN own IS NOT NULL THEN 'own' WHEN typical IS NOT NULL THEN 'manufacturer'
           ELSE 'overall' END AS filled_from
FROM priced LEFT JOIN makers USING (maker)
