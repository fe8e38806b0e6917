SELECT grouping(Annee, Pays, Categorie)::INT AS level, Annee, Pays, Categorie,
    sum(amount)::DECIMAL(29, 4) AS ChiffreAffaires, sum(Quantity)::BIGINT AS QuantiteVendue,
    count(DISTINCT OrderID) AS NombreCommandes, count(DISTINCT CustomerID) AS customer_count
FROM named_sales
GROUP BY CUBE (Annee, Pays, Categorie)
HAVING count(*) > 0
