WITH firsts AS (
    SELECT entry.key AS attribute_key, product_id, arg_min(entry.value, place) AS value
    FROM (SELECT product_id, unnest(details) AS entry, generate_subscripts(details, 1) AS place FROM products)
    GROUP BY ALL
)
SELECT attribute_key, count(DISTINCT value) + (count(value) < total)::INT AS distinct_count,
       100 * distinct_count / total AS distinct_percentage
FROM firsts, (SELECT count(*) AS total FROM products)
GROUP BY attribute_key, total
