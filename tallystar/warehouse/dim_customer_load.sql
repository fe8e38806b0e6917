SELECT row_number() OVER (ORDER BY CustomerID) AS ClientID,
    * REPLACE (
        coalesce(Region, 'Non spécifié') AS Region, coalesce(Fax, 'Non disponible') AS Fax
    ),
    DATE '2024-08-15' AS DateDebut, true AS Actif, 'Python_ETL' AS SourceSystem
FROM loaded_customers
