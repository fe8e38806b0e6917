SELECT CustomerID, count(day) AS order_days, median(gap)::DOUBLE AS median_gap,
    max(gap)::INT AS longest_gap, (DATE '2024-08-15' - max(day))::INT AS idle_days,
    CASE WHEN order_days = 0 THEN 'never' WHEN order_days = 1 THEN 'once'
        WHEN idle_days > longest_gap THEN 'lapsed' ELSE 'active'
    END AS status
FROM customers
LEFT JOIN (
    SELECT *, day - lag(day) OVER (PARTITION BY CustomerID ORDER BY day) AS gap
    FROM (SELECT DISTINCT CustomerID, OrderDate::DATE AS day FROM order_headers)
    WHERE day IS NOT NULL
) USING (CustomerID)
GROUP BY CustomerID
