WITH checked AS (
    SELECT product_id, sku, list_filter([
        if(category IS NULL, 'no_category', NULL),
        if(NOT (isfinite(price) AND price > 0), 'bad_price', NULL),
        if(title IS NULL, 'no_title', NULL),
        if(features IS NULL, 'no_features', NULL),
        if(description IS NULL, 'no_description', NULL),
        if(details IS NULL, 'no_details', NULL),
        if(count(category) OVER (PARTITION BY category) = 1, 'lone_category', NULL)
    ], lambda problem: problem IS NOT NULL) AS problems
    FROM products
)
SELECT * FROM checked WHERE len(problems) > 0
