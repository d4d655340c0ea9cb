WITH sorted AS (SELECT coalesce(list(price ORDER BY price), []) AS prices FROM products WHERE isfinite(price)),
deciles AS (SELECT list_transform(range(1, 10), lambda k: prices[(k * len(prices) + 9) // 10]) AS cuts FROM sorted),
priced AS (
    SELECT NULL::DATE AS week_start, price FROM products
    UNION ALL
    SELECT date_trunc('week', timezone('UTC', listed_at))::DATE, price
    FROM (SELECT DISTINCT listing_id, listed_at, price FROM listings WHERE listed_at IS NOT NULL)
),
binned AS (
    SELECT week_start, if(isfinite(price), len(list_filter(cuts, lambda cut: cut < price)), 10) AS own_bin
    FROM priced, deciles
),
shares AS (
    SELECT week_start, bin, count(*) AS size, greatest(avg((own_bin = bin)::INT), 0.0001) AS share
    FROM binned, range(11) AS bins (bin) GROUP BY ALL
)
SELECT a.week_start, a.size AS listing_count, sum((a.share - e.share) * ln(a.share / e.share)) AS psi,
       psi > 0.2 AS drifted
FROM shares AS a JOIN shares AS e USING (bin)
WHERE a.week_start IS NOT NULL AND e.week_start IS NULL
GROUP BY a.week_start, a.size
