SELECT product_id, products.sku, count(fact_id) OVER (PARTITION BY product_id) AS fact_count,
       observed_at, rating, units_sold
FROM products
LEFT JOIN market_facts ON nullif(lower(trim(products.sku, ' ')), '') = lower(trim(market_facts.sku, ' '))
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY observed_at DESC, fact_id DESC) = 1
