SELECT OrderID, CustomerID, EmployeeID, ShipVia AS ShipperID,
    strftime(OrderDate, '%Y%m%d')::INT AS TempsID,
    count(*) AS line_count, count(DISTINCT ProductID) AS product_count,
    sum(Quantity)::BIGINT AS QuantiteVendue, sum(amount)::DECIMAL(29, 4) AS ChiffreAffaires,
    Freight AS FraisTransport,
    if(Freight >= 500, round(Freight * 0.1, 4), 0)::DECIMAL(19, 4) AS TaxeTransport,
    (ChiffreAffaires + Freight + TaxeTransport)::DECIMAL(29, 4) AS order_total
FROM sales
GROUP BY OrderID, CustomerID, EmployeeID, ShipVia, OrderDate, Freight
