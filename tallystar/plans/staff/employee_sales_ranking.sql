SELECT *, rank() OVER (PARTITION BY Annee ORDER BY ChiffreAffaires DESC) AS company_rank,
    rank() OVER (PARTITION BY Annee, ReportsTo ORDER BY ChiffreAffaires DESC) AS team_rank
FROM (
    SELECT EmployeeID, Annee, LastName, coalesce(ReportsTo, -1) AS ReportsTo,
        sum(amount)::DECIMAL(29, 4) AS ChiffreAffaires, count(DISTINCT OrderID) AS NombreCommandes,
        count(DISTINCT CustomerID) AS customer_count
    FROM sales JOIN employees USING (EmployeeID) GROUP BY ALL
)
