SELECT 2024 AS Annee, 8 AS Mois, 'août' AS NomMois, Client, Pays, Produit
FROM (SELECT DISTINCT Client, Pays, Produit, Categorie FROM named_sales)
ORDER BY Client, Pays, Produit, Categorie
LIMIT 10
