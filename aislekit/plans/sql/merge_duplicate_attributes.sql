WITH entries AS (
    SELECT product_id, place, entry.key AS key, entry.value AS value,
           'details_' || regexp_replace(lower(entry.key), '[^a-z0-9]', '_', 'g') AS attribute
    FROM (SELECT product_id, unnest(details) AS entry, generate_subscripts(details, 1) AS place FROM products)
)
SELECT product_id, attribute, value, key AS source_key,
       count(*) OVER (PARTITION BY product_id, attribute)::INT AS entry_count
FROM entries
QUALIFY value IS NOT NULL AND row_number() OVER (PARTITION BY product_id, attribute ORDER BY value IS NULL, place) = 1
