SELECT Pays, Annee, list(revenue ORDER BY revenue) AS order_values
FROM (
    SELECT Pays, Annee, OrderID, sum(amount) AS revenue
    FROM sales JOIN buyers USING (CustomerID) GROUP BY ALL
)
GROUP BY ALL
