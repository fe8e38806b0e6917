SELECT time_axis,
    row_number() OVER (
        PARTITION BY time_axis ORDER BY Annee DESC, Mois DESC, Client, Pays, Produit, Categorie
    )::INT AS sort_position,
    Annee, Mois, Client, Pays, Produit, Categorie,
    sum(amount)::DECIMAL(29, 4) AS ChiffreAffaires, sum(Quantity)::BIGINT AS QuantiteVendue,
    count(DISTINCT OrderID) AS NombreCommandes
FROM sales_on_both_axes
GROUP BY time_axis, Annee, Mois, Client, Pays, Produit, Categorie
QUALIFY sort_position <= 1000
