SELECT coalesce(sum(amount), 0)::DECIMAL(29, 4) AS ChiffreAffaires,
    count(DISTINCT (OrderID, Client, Pays, Produit, Categorie)) AS NombreCommandes,
    ChiffreAffaires::DOUBLE / greatest(NombreCommandes, 1) AS PanierMoyen,
    count(DISTINCT OrderID) AS distinct_orders,
    ChiffreAffaires::DOUBLE / greatest(distinct_orders, 1) AS true_basket,
    (SELECT Client FROM named_sales GROUP BY 1 ORDER BY sum(amount) DESC, 1 LIMIT 1)
        AS best_customer,
    (SELECT Pays FROM named_sales GROUP BY 1 ORDER BY sum(amount) DESC, 1 LIMIT 1) AS best_country
FROM named_sales
