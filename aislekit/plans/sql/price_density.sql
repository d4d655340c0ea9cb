WITH prices AS (SELECT price AS x FROM products WHERE isfinite(price)),
span AS (
    SELECT stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) - 2 * h AS lo, max(x) + 2 * h AS hi
    FROM prices HAVING min(x) < max(x)
),
curve AS (
    SELECT point_no::INT AS point_no, price, avg(exp(-pow((price - x) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS estimate
    FROM (SELECT point_no, h, lo + point_no * (hi - lo) / 99 AS price FROM span, range(100) AS grid (point_no)), prices
    GROUP BY ALL
)
SELECT point_no, price, if(estimate < 1e-15, 0, estimate) AS density FROM curve
