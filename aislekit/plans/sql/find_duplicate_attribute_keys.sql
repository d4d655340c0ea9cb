WITH entries AS (
    SELECT product_id, place, entry.key AS key, entry.value AS value,
           'details_' || regexp_replace(lower(entry.key), '[^a-z0-9]', '_', 'g') AS attribute
    FROM (SELECT product_id, unnest(details) AS entry, generate_subscripts(details, 1) AS place FROM products)
)
SELECT attribute, list_sort(list(DISTINCT key)) AS spellings, count(DISTINCT lower(key)) = 1 AS case_only,
       count(DISTINCT product_id) AS product_count, count(DISTINCT product_id) FILTER (different > 1) AS conflict_count
FROM (SELECT *, count(DISTINCT value) OVER (PARTITION BY product_id, attribute) AS different FROM entries)
GROUP BY attribute
HAVING count(DISTINCT key) > 1
