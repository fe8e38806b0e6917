WITH states AS (
    FROM customer_updates WHERE Operation <> 'D'
    QUALIFY row_number() OVER (PARTITION BY CustomerID, ChangedAt ORDER BY ChangeID DESC) = 1
),
credited AS (
    SELECT Annee, OrderID, amount, Pays AS today, if(ChangeID IS NULL, Pays, Country) AS back_then
    FROM (FROM sales JOIN buyers USING (CustomerID)) s
    ASOF LEFT JOIN states ON states.CustomerID = s.CustomerID AND ChangedAt <= OrderDate
)
SELECT Annee, back_then AS Pays, sum(amount)::DECIMAL(29, 4) AS ChiffreAffaires,
    count(DISTINCT OrderID) AS NombreCommandes,
    sum(if(back_then IS DISTINCT FROM today, amount, 0))::DECIMAL(29, 4) AS moved_revenue
FROM credited
GROUP BY ALL
