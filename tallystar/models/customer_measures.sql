SELECT CustomerID, (DATE '2024-08-15' - max(OrderDate)::DATE)::INT AS recency_days,
    count(DISTINCT OrderID) AS NombreCommandes, sum(amount)::DECIMAL(29, 4) AS ChiffreAffaires
FROM sales JOIN buyers USING (CustomerID)
GROUP BY ALL
