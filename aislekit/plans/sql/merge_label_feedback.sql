WITH verdicts AS (
    SELECT sku, category AS verdict FROM label_reviews
    WHERE category IS NOT NULL AND sku <> ''
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY reviewed_at DESC, review_id DESC) = 1
)
SELECT 'products' AS source, product_id AS source_id, sku, title, coalesce(verdict, products.category) AS category,
       if(verdict IS NOT NULL AND verdict IS DISTINCT FROM products.category, 'corrected', 'kept') AS action
FROM products LEFT JOIN verdicts USING (sku)
UNION ALL
SELECT 'listings', listing_id, sku, title, verdict, 'added'
FROM listings JOIN verdicts USING (sku) ANTI JOIN products USING (sku)
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY received_at DESC, listing_id DESC) = 1
