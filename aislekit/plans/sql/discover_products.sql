WITH counts (column_name, data_type, total, filled, different) AS (
    SELECT 'category', 'string', count(*), count(category), count(DISTINCT category) FROM products
    UNION ALL
    SELECT 'price', 'double', count(*), count(price), count(DISTINCT price) FROM products
    UNION ALL
    SELECT 'title', 'string', count(*), count(title), count(DISTINCT title) FROM products
    UNION ALL
    SELECT 'features', 'array<string>', count(*), count(features), count(DISTINCT features) FROM products
    UNION ALL
    SELECT 'description', 'array<string>', count(*), count(description), count(DISTINCT description) FROM products
    UNION ALL
    SELECT 'sku', 'string', count(*), count(sku), count(DISTINCT sku) FROM products
    UNION ALL
    SELECT 'manufacturer', 'string', count(*), count(manufacturer), count(DISTINCT manufacturer) FROM products
)
SELECT column_name, data_type, total - filled AS null_count, 100 * null_count / total AS null_percentage,
       different + (filled < total)::INT AS distinct_count, 100 * distinct_count / total AS distinct_percentage
FROM counts
