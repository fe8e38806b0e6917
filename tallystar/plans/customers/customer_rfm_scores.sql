SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY NombreCommandes) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY ChiffreAffaires) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT CustomerID, (DATE '2024-08-15' - max(OrderDate)::DATE)::INT AS recency_days,
        count(DISTINCT OrderID) AS NombreCommandes, sum(amount)::DECIMAL(29, 4) AS ChiffreAffaires
    FROM sales JOIN buyers USING (CustomerID) GROUP BY CustomerID
)
