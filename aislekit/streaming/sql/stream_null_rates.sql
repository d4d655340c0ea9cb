WITH sizes AS (
    SELECT DISTINCT listing_id, timezone('UTC', coalesce(listed_at, received_at))::DATE AS day,
           unnest(['price', 'title', 'features', 'description', 'details', 'sku', 'manufacturer']) AS column_name,
           unnest([
               if(price IS NULL, NULL, 1), len(title), len(features), len(description), len(details), len(sku),
               len(manufacturer)
           ]) AS size
    FROM listings
)
SELECT day, column_name, count(*) AS row_count, count(*) - count(size) AS null_count,
       count(*) FILTER (size = 0) AS empty_count, null_count / row_count AS null_rate
FROM sizes
GROUP BY day, column_name
