WITH entries AS (
    SELECT product_id, place, entry.key AS key, entry.value AS value,
           'details_' || regexp_replace(lower(entry.key), '[^a-z0-9]', '_', 'g') AS attribute
    FROM (SELECT product_id, unnest(details) AS entry, generate_subscripts(details, 1) AS place FROM products)
),
vocabulary AS (SELECT attribute, row_number() OVER (ORDER BY attribute)::INT - 1 AS number
    FROM entries GROUP BY attribute),
numbers AS (
    SELECT product_id, list_sort(list(DISTINCT number)) AS present
    FROM entries JOIN vocabulary USING (attribute) WHERE value IS NOT NULL GROUP BY product_id
)
SELECT product_id, (SELECT count(*)::INT FROM vocabulary) AS vocabulary_size, coalesce(present, []) AS present
FROM products LEFT JOIN numbers USING (product_id)
