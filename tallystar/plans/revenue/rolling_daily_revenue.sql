WITH daily AS (
    SELECT Pays, OrderDate::DATE AS day, sum(amount) AS revenue
    FROM sales JOIN buyers USING (CustomerID) GROUP BY ALL
),
grid AS (
    SELECT Pays,
        unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM daily))::DATE
            AS order_day
    FROM (SELECT DISTINCT Pays FROM daily)
)
SELECT grid.Pays, order_day, coalesce(revenue, 0)::DECIMAL(29, 4) AS ChiffreAffaires,
    (sum(ChiffreAffaires) OVER (series ROWS 6 PRECEDING))::DECIMAL(29, 4) AS revenue_7d,
    (sum(ChiffreAffaires) OVER (series ROWS 27 PRECEDING))::DECIMAL(29, 4) AS revenue_28d
FROM grid LEFT JOIN daily ON daily.Pays IS NOT DISTINCT FROM grid.Pays AND day = order_day
WINDOW series AS (PARTITION BY grid.Pays ORDER BY order_day)
