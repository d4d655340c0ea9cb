WITH span AS (SELECT ln(min(price)) AS lo, ln(max(price)) AS hi FROM products WHERE isfinite(price) AND price > 0),
vocabulary AS (
    SELECT DISTINCT 'details_' || regexp_replace(lower(entry.key), '[^a-z0-9]', '_', 'g') AS attribute, true AS is_known
    FROM (SELECT unnest(details) AS entry FROM products)
),
present AS (
    SELECT DISTINCT listing_id, 'details_' || regexp_replace(lower(entry.key), '[^a-z0-9]', '_', 'g') AS attribute
    FROM (SELECT listing_id, unnest(details) AS entry FROM listings)
    WHERE entry.value IS NOT NULL
),
sorted AS (
    SELECT listing_id, list(attribute ORDER BY attribute) FILTER (is_known) AS known,
           list(attribute ORDER BY attribute) FILTER (is_known IS NULL) AS unseen
    FROM present LEFT JOIN vocabulary USING (attribute) GROUP BY listing_id
)
SELECT listing_id,
       (CASE WHEN isfinite(price) AND price > 0 AND hi > lo THEN (ln(price) - lo) / (hi - lo) END)::FLOAT
           AS price_log_norm,
       coalesce(known, []) AS known, coalesce(unseen, []) AS unseen
FROM (SELECT DISTINCT listing_id, price FROM listings) LEFT JOIN sorted USING (listing_id), span
