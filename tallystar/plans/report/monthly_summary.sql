SELECT 2024 AS Annee, 8 AS Mois, 'août' AS NomMois, Client, Pays, Produit, Categorie,
    sum(amount)::DECIMAL(29, 4) AS ChiffreAffaires, sum(Quantity)::BIGINT AS QuantiteVendue,
    count(DISTINCT OrderID) AS NombreCommandes
FROM named_sales
GROUP BY Client, Pays, Produit, Categorie
