SELECT row_number() OVER (ORDER BY OrderID, ProductID, UnitPrice, Quantity, Discount) AS VenteID,
    OrderID, ProductID, UnitPrice AS PrixUnitaire, Quantity AS Quantite, Discount AS Remise,
    coalesce(c.n, -1) AS ClientID, coalesce(p.n, -1) AS ProduitID,
    coalesce(e.n, -1) AS EmployeID, coalesce(s.n, -1) AS TransporteurID
FROM sales
LEFT JOIN (SELECT CustomerID AS id, rank() OVER (ORDER BY id) AS n FROM customers) c
    ON c.id = CustomerID
LEFT JOIN (SELECT ProductID AS id, rank() OVER (ORDER BY id) AS n FROM products) p
    ON p.id = ProductID
LEFT JOIN (SELECT EmployeeID AS id, rank() OVER (ORDER BY id) AS n FROM employees) e
    ON e.id = EmployeeID
LEFT JOIN (SELECT ShipperID AS id, rank() OVER (ORDER BY id) AS n FROM shippers) s
    ON s.id = ShipVia
