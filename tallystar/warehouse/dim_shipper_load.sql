SELECT row_number() OVER (ORDER BY ShipperID) AS TransporteurID, *,
    DATE '2024-08-15' AS DateDebut, true AS Actif, 'Python_ETL_v1.0' AS SourceSystem
FROM loaded_shippers
