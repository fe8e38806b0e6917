SELECT Annee, Pays, Categorie,
    (sum(amount) FILTER (quarter(OrderDate) = 1))::DECIMAL(29, 4) AS q1,
    (sum(amount) FILTER (quarter(OrderDate) = 2))::DECIMAL(29, 4) AS q2,
    (sum(amount) FILTER (quarter(OrderDate) = 3))::DECIMAL(29, 4) AS q3,
    (sum(amount) FILTER (quarter(OrderDate) = 4))::DECIMAL(29, 4) AS q4,
    sum(amount)::DECIMAL(29, 4) AS year_total
FROM named_sales
GROUP BY ALL
