WITH present AS (
    SELECT DISTINCT product_id, 'details_' || regexp_replace(lower(entry.key), '[^a-z0-9]', '_', 'g') AS attribute
    FROM (SELECT product_id, unnest(details) AS entry FROM products)
    WHERE entry.value IS NOT NULL
),
shares AS (SELECT *, count(*) OVER (PARTITION BY attribute) / (SELECT count(*) FROM products) AS share FROM present)
SELECT a.attribute AS attribute_a, b.attribute AS attribute_b, count(*) AS both_count,
       count(*) / (SELECT count(*) FROM products) - a.share * b.share AS covariance
FROM shares AS a JOIN shares AS b ON a.product_id = b.product_id AND a.attribute <= b.attribute
GROUP BY a.attribute, b.attribute, a.share, b.share
