SELECT product_id, category,
       CASE WHEN category IS NOT NULL THEN dense_rank() OVER (ORDER BY category NULLS LAST)::INT - 1 END AS class_id
FROM products
