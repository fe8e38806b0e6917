-- The rows that freight is allocated to.
SELECT OrderID, ProductID, sum(amount)::DECIMAL(29, 4) AS ChiffreAffaires, Freight AS FraisTransport
FROM sales
GROUP BY ALL
