SELECT row_number() OVER (ORDER BY ProductID) AS ProduitID, ProductID, ProductName,
    SupplierID, coalesce(SupplierName, 'Fournisseur inconnu') AS SupplierName,
    CategoryID, coalesce(CategoryName, 'Catégorie non définie') AS CategoryName,
    QuantityPerUnit, UnitPrice,
    coalesce(UnitsInStock, 0)::SMALLINT AS UnitsInStock,
    coalesce(UnitsOnOrder, 0)::SMALLINT AS UnitsOnOrder,
    coalesce(ReorderLevel, 0)::SMALLINT AS ReorderLevel,
    coalesce(Discontinued, false) AS Discontinued,
    DATE '2024-08-15' AS DateDebut, true AS Actif, 'Python_ETL_v1.0' AS SourceSystem
FROM loaded_products
