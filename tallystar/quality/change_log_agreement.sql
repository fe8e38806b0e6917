WITH customer_states AS (
    FROM customer_updates WHERE ChangedAt <= '2024-08-15 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY ChangedAt DESC, ChangeID DESC) = 1
),
order_states AS (
    FROM order_updates WHERE ChangedAt <= '2024-08-15 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY OrderID ORDER BY ChangedAt DESC, ChangeID DESC) = 1
),
compared (table_name, deleted, present, differing) AS (
    SELECT 'customers', Operation = 'D', t.CustomerID IS NOT NULL, concat_ws(',',
        if(t.CompanyName IS DISTINCT FROM l.CompanyName, 'CompanyName', NULL),
        if(t.ContactName IS DISTINCT FROM l.ContactName, 'ContactName', NULL),
        if(t.ContactTitle IS DISTINCT FROM l.ContactTitle, 'ContactTitle', NULL),
        if(t.Address IS DISTINCT FROM l.Address, 'Address', NULL),
        if(t.City IS DISTINCT FROM l.City, 'City', NULL),
        if(t.Region IS DISTINCT FROM l.Region, 'Region', NULL),
        if(t.PostalCode IS DISTINCT FROM l.PostalCode, 'PostalCode', NULL),
        if(t.Country IS DISTINCT FROM l.Country, 'Country', NULL),
        if(t.Phone IS DISTINCT FROM l.Phone, 'Phone', NULL),
        if(t.Fax IS DISTINCT FROM l.Fax, 'Fax', NULL))
    FROM customer_states l LEFT JOIN customers t ON t.CustomerID = l.CustomerID
    UNION ALL
    SELECT 'order_headers', Operation = 'D', t.OrderID IS NOT NULL, concat_ws(',',
        if(t.CustomerID IS DISTINCT FROM l.CustomerID, 'CustomerID', NULL),
        if(t.EmployeeID IS DISTINCT FROM l.EmployeeID, 'EmployeeID', NULL),
        if(t.OrderDate IS DISTINCT FROM l.OrderDate, 'OrderDate', NULL),
        if(t.RequiredDate IS DISTINCT FROM l.RequiredDate, 'RequiredDate', NULL),
        if(t.ShippedDate IS DISTINCT FROM l.ShippedDate, 'ShippedDate', NULL),
        if(t.ShipVia IS DISTINCT FROM l.ShipVia, 'ShipVia', NULL),
        if(t.Freight IS DISTINCT FROM l.Freight, 'Freight', NULL))
    FROM order_states l LEFT JOIN order_headers t ON t.OrderID = l.OrderID
),
findings AS (
    SELECT table_name,
        CASE WHEN deleted THEN if(present, 'not_deleted', 'agrees') WHEN NOT present THEN 'missing'
            WHEN differing <> '' THEN 'differs' ELSE 'agrees'
        END AS finding,
        if(finding = 'differs', differing, NULL) AS "columns"
    FROM compared
)
SELECT *, count(*) AS key_count FROM findings GROUP BY ALL
