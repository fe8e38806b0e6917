SELECT Client, Pays, Produit, Categorie,
    sum(amount)::DECIMAL(29, 4) AS ChiffreAffaires, sum(Quantity)::BIGINT AS QuantiteVendue,
    count(DISTINCT OrderID) AS NombreCommandes,
    row_number() OVER (ORDER BY sum(amount) DESC, Client, Pays, Produit, Categorie) AS sort_position
FROM named_sales
GROUP BY Client, Pays, Produit, Categorie
