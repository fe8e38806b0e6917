SELECT p.SupplierID, coalesce(any_value(CompanyName), 'Fournisseur inconnu') AS SupplierName,
    count(*) AS product_count,
    count(*) FILTER (ProductID NOT IN (SELECT ProductID FROM sales)) AS unsold_products,
    coalesce(sum(UnitsInStock * UnitPrice), 0)::DECIMAL(29, 4) AS stock_value,
    coalesce(any_value(revenue), 0)::DECIMAL(29, 4) AS ChiffreAffaires,
    coalesce(any_value(orders), 0) AS NombreCommandes
FROM products p
LEFT JOIN suppliers s ON s.SupplierID = p.SupplierID
LEFT JOIN (
    SELECT SupplierID, sum(amount) AS revenue, count(DISTINCT OrderID) AS orders
    FROM sales JOIN products USING (ProductID) GROUP BY SupplierID
) sold ON sold.SupplierID IS NOT DISTINCT FROM p.SupplierID
GROUP BY p.SupplierID
