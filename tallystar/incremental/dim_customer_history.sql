WITH changes AS (
    SELECT *, if(Operation = 'D', [], [CompanyName, City, Country]) AS state
    FROM customer_updates
    QUALIFY row_number() OVER (PARTITION BY CustomerID, ChangedAt ORDER BY ChangeID DESC) = 1
),
turns AS (
    FROM changes
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY CustomerID ORDER BY ChangedAt)
),
spans AS (
    SELECT *, lead(ChangedAt) OVER (PARTITION BY CustomerID ORDER BY ChangedAt) AS DateFin
    FROM turns
)
SELECT CustomerID,
    row_number() OVER (PARTITION BY CustomerID ORDER BY ChangedAt)::INT AS version_no,
    CompanyName, City, Country, ChangedAt AS DateDebut, DateFin, DateFin IS NULL AS Actif
FROM spans WHERE Operation <> 'D'
UNION ALL
SELECT CustomerID, 1, CompanyName, City, Country, NULL, NULL, true
FROM customers ANTI JOIN customer_updates USING (CustomerID)
