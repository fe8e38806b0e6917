SELECT CustomerID, count(*) FILTER (OrderDate < '2024-01-01') AS past_orders,
    past_orders = count(*) AS churned
FROM order_headers JOIN customers USING (CustomerID)
WHERE OrderDate < DATE '2024-01-01' + 180
GROUP BY CustomerID
HAVING past_orders > 0
