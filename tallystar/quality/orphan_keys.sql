WITH orphans (dimension, key, amount) AS (
    SELECT 'Dim_Client', CustomerID, amount FROM sales ANTI JOIN customers USING (CustomerID)
    UNION ALL
    SELECT 'Dim_Produit', ProductID::VARCHAR, amount FROM sales ANTI JOIN products USING (ProductID)
    UNION ALL
    SELECT 'Dim_Employe', EmployeeID::VARCHAR, amount
    FROM sales ANTI JOIN employees USING (EmployeeID)
    UNION ALL
    SELECT 'Dim_Transporteur', ShipVia::VARCHAR, amount
    FROM sales ANTI JOIN shippers ON ShipVia = ShipperID
)
SELECT d.dimension, count(o.dimension) AS orphan_rows, orphan_rows - count(key) AS null_key_rows,
    count(DISTINCT key) AS missing_keys, coalesce(sum(amount), 0)::DECIMAL(29, 4) AS orphan_revenue
FROM (VALUES ('Dim_Client'), ('Dim_Produit'), ('Dim_Employe'), ('Dim_Transporteur')) d (dimension)
LEFT JOIN orphans o ON o.dimension = d.dimension
GROUP BY d.dimension
