WITH members AS (
    SELECT * EXCLUDE (ChangeID, ChangedAt, Operation), true AS Actif
    FROM latest_customer_changes WHERE Operation <> 'D'
    UNION ALL
    SELECT c.*, Operation IS NULL
    FROM customers c LEFT JOIN latest_customer_changes l ON l.CustomerID = c.CustomerID
    WHERE coalesce(Operation, 'D') = 'D'
)
SELECT
    row_number() OVER (ORDER BY CustomerID NOT IN (SELECT CustomerID FROM customers), CustomerID)
        AS ClientID,
    * REPLACE (coalesce(Region, 'Non spécifié') AS Region, coalesce(Fax, 'Non disponible') AS Fax)
FROM members
