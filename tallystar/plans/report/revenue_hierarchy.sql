WITH tiles AS (
    SELECT Pays, Client, sum(amount)::DECIMAL(29, 4) AS revenue FROM named_sales GROUP BY ALL
)
SELECT 'customer' AS level, Pays, Client, revenue AS ChiffreAffaires,
    revenue::DOUBLE AS colour_value
FROM tiles
UNION ALL
SELECT 'country', Pays, NULL, sum(revenue)::DECIMAL(29, 4),
    sum(pow(revenue, 2)) / nullif(sum(revenue), 0)
FROM tiles
GROUP BY Pays
