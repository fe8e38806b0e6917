SELECT Pays, Annee,
    row_number() OVER (PARTITION BY Pays, Annee ORDER BY sum(amount) DESC, ProductID)::INT
        AS sort_position,
    ProductID, Produit, sum(amount)::DECIMAL(29, 4) AS ChiffreAffaires,
    sum(Quantity)::BIGINT AS QuantiteVendue
FROM named_sales
GROUP BY Pays, Annee, ProductID, Produit
QUALIFY sort_position <= 5
