WITH labeled AS (SELECT * FROM products WHERE category IS NOT NULL),
present AS (
    SELECT DISTINCT product_id, category,
           'details_' || regexp_replace(lower(entry.key), '[^a-z0-9]', '_', 'g') AS attribute
    FROM (SELECT product_id, category, unnest(details) AS entry FROM labeled)
    WHERE entry.value IS NOT NULL
),
sizes AS (SELECT category, count(*) AS size FROM labeled GROUP BY category),
overall AS (SELECT attribute, count(*) / (SELECT count(*) FROM labeled) AS share FROM present GROUP BY attribute)
SELECT category, attribute, count(*) AS product_count, count(*) / size AS coverage, coverage / share AS lift
FROM present JOIN sizes USING (category) JOIN overall USING (attribute)
GROUP BY category, attribute, size, share
