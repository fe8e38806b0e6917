SELECT Categorie, target::INT AS Mois,
    sum(if(Annee = 2024 AND s.Mois = target, amount, 0))::DECIMAL(29, 4) AS ChiffreAffaires
FROM (SELECT *, unnest(range(1, 8)) AS target FROM sales JOIN goods USING (ProductID)) s
GROUP BY Categorie, target
HAVING min(Annee) < 2024
