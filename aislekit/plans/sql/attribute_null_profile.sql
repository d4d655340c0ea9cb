WITH filled AS (
    SELECT entry.key AS attribute_key, count(DISTINCT product_id) FILTER (entry.value IS NOT NULL) AS n
    FROM (SELECT product_id, unnest(details) AS entry FROM products)
    GROUP BY ALL
)
SELECT attribute_key, total - n AS null_count, 100 * null_count / total AS null_percentage,
       null_count * 10 <= total * 9 AS well_filled
FROM filled, (SELECT count(*) AS total FROM products)
