SELECT row_number() OVER (ORDER BY EmployeeID) AS EmployeID,
    * REPLACE (
        BirthDate::DATE AS BirthDate, HireDate::DATE AS HireDate,
        coalesce(Region, 'Non spécifié') AS Region, coalesce(ReportsTo, -1) AS ReportsTo
    ),
    DATE '2024-08-15' AS DateDebut, true AS Actif, 'Python_ETL_v1.0' AS SourceSystem
FROM loaded_employees
