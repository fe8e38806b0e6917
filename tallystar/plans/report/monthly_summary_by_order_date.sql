SELECT Annee, Mois, NomMois, Client, Pays, Produit, Categorie,
    sum(amount)::DECIMAL(29, 4) AS ChiffreAffaires, sum(Quantity)::BIGINT AS QuantiteVendue,
    count(DISTINCT OrderID) AS NombreCommandes
FROM named_sales JOIN months USING (Mois)
GROUP BY ALL
