SELECT Categorie, sum(amount)::DECIMAL(29, 4) AS ChiffreAffaires,
    row_number() OVER (ORDER BY sum(amount) DESC, Categorie)::INT AS sort_position
FROM named_sales
GROUP BY Categorie
