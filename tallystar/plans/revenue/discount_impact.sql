SELECT Annee, Categorie, count(*) AS line_count, count(*) FILTER (rate > 0) AS discounted_lines,
    sum(Quantity * UnitPrice)::DECIMAL(29, 4) AS gross_amount,
    sum(amount)::DECIMAL(29, 4) AS ChiffreAffaires,
    (gross_amount - ChiffreAffaires)::DECIMAL(29, 4) AS discount_amount,
    discount_amount::DOUBLE / nullif(gross_amount, 0) AS effective_rate
FROM sales JOIN goods USING (ProductID)
GROUP BY Annee, Categorie
