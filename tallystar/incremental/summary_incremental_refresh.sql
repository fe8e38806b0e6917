SELECT year(OrderDate)::INT AS Annee, month(OrderDate)::INT AS Mois, CustomerID,
    sum(amount)::DECIMAL(29, 4) AS ChiffreAffaires, sum(Quantity)::BIGINT AS QuantiteVendue,
    count(DISTINCT OrderID) AS NombreCommandes
FROM priced_lines JOIN changed_headers USING (OrderID)
WHERE is_complete AND EmployeeID IS NOT NULL AND ShipVia IS NOT NULL
    AND OrderDate IS NOT NULL AND Freight IS NOT NULL
GROUP BY ALL
