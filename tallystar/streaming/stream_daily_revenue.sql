SELECT OrderDate::DATE AS order_day, Categorie, count(*) AS line_count,
    sum(Quantity)::BIGINT AS QuantiteVendue, sum(amount)::DECIMAL(29, 4) AS ChiffreAffaires
FROM sales JOIN goods USING (ProductID)
GROUP BY ALL
