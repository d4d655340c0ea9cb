SELECT category, count(*) AS product_count, 100 * count(*) / sum(count(*)) OVER () AS total_percentage,
       rank() OVER (ORDER BY count(*) DESC)::INT AS size_rank,
       category IS NOT NULL AND count(*) >= 300 AS enough_examples
FROM products
GROUP BY category
