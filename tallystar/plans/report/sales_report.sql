WITH summary AS (
    SELECT year(DateChargement) AS Annee, c.CompanyName AS Client, c.Country AS Pays, ProductName,
        coalesce(CategoryName, 'Catégorie non définie') AS Categorie,
        sum(MontantVente) AS revenue, count(DISTINCT OrderID) AS orders
    FROM loaded_fact
    JOIN loaded_customers c USING (CustomerID)
    JOIN loaded_products USING (ProductID)
    GROUP BY ALL
),
totals AS (
    SELECT coalesce(sum(revenue), 0) AS total, coalesce(sum(orders), 0) AS n,
        (total * 10000)::HUGEINT AS units,
        coalesce(sign(units) * ((2 * abs(units) + n) // nullif(2 * n, 0)), 0) AS basket_units
    FROM summary
),
by_customer AS (SELECT Client AS name, sum(revenue) AS total FROM summary GROUP BY 1),
by_country AS (SELECT Pays AS name, sum(revenue) AS total FROM summary GROUP BY 1),
figures (section, label, sublabel, figure) AS (
    SELECT 'kpi', 'revenue', NULL, total FROM totals
    UNION ALL SELECT 'kpi', 'orders', NULL, n::BIGINT FROM totals
    UNION ALL SELECT 'kpi', 'basket', NULL, basket_units::DECIMAL(30, 0) * 0.0001 FROM totals
    UNION ALL SELECT 'year', Annee::VARCHAR, NULL, sum(revenue) FROM summary GROUP BY Annee
    UNION ALL SELECT 'category', Categorie, NULL, sum(revenue) FROM summary GROUP BY Categorie
    UNION ALL SELECT 'country_customer', Pays, Client, sum(revenue) FROM summary GROUP BY 2, 3
    UNION ALL
    (SELECT 'top_customer', name, NULL, total FROM by_customer ORDER BY 4 DESC, 2 LIMIT 10)
    UNION ALL
    (SELECT 'best_customer', name, NULL, total FROM by_customer ORDER BY 4 DESC, 2 LIMIT 1)
    UNION ALL
    (SELECT 'best_country', name, NULL, total FROM by_country ORDER BY 4 DESC, 2 LIMIT 1)
)
SELECT section, label, sublabel, figure::DECIMAL(29, 4) AS value FROM figures
