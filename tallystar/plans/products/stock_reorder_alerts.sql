SELECT ProductID, ProductName, SupplierID, coalesce(units, 0)::BIGINT AS committed_units,
    coalesce(UnitsInStock, 0)::BIGINT + coalesce(UnitsOnOrder, 0) - committed_units
        AS available_units,
    coalesce(ReorderLevel, 0) - available_units AS shortfall
FROM products
LEFT JOIN (
    SELECT ProductID, sum(Quantity) AS units
    FROM order_lines WHERE Quantity > 0 AND ShippedDate IS NULL GROUP BY ProductID
) USING (ProductID)
WHERE Discontinued IS NOT TRUE AND shortfall > 0
