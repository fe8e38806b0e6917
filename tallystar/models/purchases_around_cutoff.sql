SELECT CustomerID, ProductID, bool_or(OrderDate < '2024-01-01') AS bought_before,
    bool_or(OrderDate >= '2024-01-01') AS bought_later
FROM order_lines JOIN buyers USING (CustomerID) JOIN goods USING (ProductID)
WHERE Quantity > 0
GROUP BY ALL
