WITH in_products AS (
    SELECT DISTINCT product_id, 'details_' || regexp_replace(lower(entry.key), '[^a-z0-9]', '_', 'g') AS attribute
    FROM (SELECT product_id, unnest(details) AS entry FROM products)
    WHERE entry.value IS NOT NULL
),
in_listings AS (
    SELECT DISTINCT listing_id, 'details_' || regexp_replace(lower(entry.key), '[^a-z0-9]', '_', 'g') AS attribute
    FROM (SELECT listing_id, unnest(details) AS entry FROM listings)
    WHERE entry.value IS NOT NULL
),
counts AS (
    SELECT attribute, count(product_id)::DOUBLE AS a, count(listing_id)::DOUBLE AS c,
           (SELECT count(*) FROM products) - a AS b, (SELECT count(DISTINCT listing_id) FROM listings) - c AS d
    FROM (SELECT * FROM in_products UNION ALL BY NAME SELECT * FROM in_listings)
    GROUP BY attribute
)
SELECT attribute, a / (a + b) AS product_share, c / (c + d) AS listing_share,
       coalesce((a + b + c + d) * pow(a * d - b * c, 2) / nullif((a + b) * (c + d) * (a + c) * (b + d), 0), 0)
           AS chi_square,
       chi_square > 3.841 AS drifted, a = 0 AS is_new
FROM counts
