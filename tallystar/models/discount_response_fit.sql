SELECT Categorie, count(*) AS line_count,
    if(max(Discount) - min(Discount) >= 1e-6, regr_slope(ln(Quantity), Discount), NULL) AS slope,
    avg(ln(Quantity)) - slope * avg(Discount) AS intercept
FROM sales JOIN goods USING (ProductID)
WHERE Quantity > 0 AND Discount >= 0 AND Discount < 1
GROUP BY Categorie
