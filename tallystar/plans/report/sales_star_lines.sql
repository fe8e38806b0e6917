SELECT OrderID, ProductID, CustomerID, strftime(OrderDate, '%Y%m%d')::INT AS TempsID,
    Client, Pays, Produit, Categorie, Quantity AS Quantite,
    TRY_CAST(amount AS DECIMAL(19, 4)) AS MontantVente
FROM named_sales
