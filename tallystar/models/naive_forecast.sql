SELECT Categorie, sum(amount) / 12 AS forecast
FROM sales JOIN goods USING (ProductID)
WHERE Annee = 2023
GROUP BY ALL
