WITH RECURSIVE chain AS (
    SELECT category, category AS reached, 0 AS hops FROM taxonomy
    UNION ALL
    SELECT chain.category, merged_into, hops + 1
    FROM chain JOIN taxonomy ON taxonomy.category = reached
    WHERE merged_into IS NOT NULL AND hops < (SELECT count(*) FROM taxonomy)
),
ends AS (SELECT * FROM chain WHERE reached NOT IN (SELECT category FROM taxonomy WHERE merged_into IS NOT NULL))
SELECT product_id, products.category, coalesce(reached, products.category) AS current_category,
       coalesce(hops, 0) AS hops, department
FROM products
LEFT JOIN ends ON ends.category = products.category
LEFT JOIN taxonomy ON taxonomy.category = coalesce(reached, products.category)
