WITH prices AS (SELECT price FROM products WHERE isfinite(price)),
span AS (
    SELECT if(min(price) = max(price), 0.5, 0) AS pad, min(price) - pad AS lo, max(price) + pad AS hi
    FROM prices HAVING count(*) > 0
),
bins AS (
    SELECT bin::INT AS bin, lo + bin * (hi - lo) / 20 AS lower_edge,
           if(bin = 19, hi, lo + (bin + 1) * (hi - lo) / 20) AS upper_edge
    FROM span, range(20) AS numbers (bin)
)
SELECT bin, lower_edge, upper_edge, count(price) AS product_count
FROM bins LEFT JOIN prices ON price >= lower_edge AND (price < upper_edge OR bin = 19)
GROUP BY ALL
