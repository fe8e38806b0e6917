-- Views that the SQL definitions of all packages may use.
WITH RECURSIVE priced_lines AS (
    SELECT *,
        coalesce(Quantity IS NOT NULL AND UnitPrice IS NOT NULL AND isfinite(Discount), false)
            AS is_complete,
        TRY_CAST(printf('%.12f', Discount) AS DECIMAL(37, 6)) AS rate,
        CASE WHEN is_complete AND (Quantity = 0 OR UnitPrice = 0) THEN 0
            ELSE TRY(CAST(round(Quantity * UnitPrice * (1 - rate), 4) AS DECIMAL(29, 4)))
        END AS amount
    FROM order_details
),
order_lines AS (
    SELECT * FROM priced_lines JOIN order_headers USING (OrderID)
),
sales AS (
    SELECT *, year(OrderDate)::INT AS Annee, month(OrderDate)::INT AS Mois
    FROM order_lines
    WHERE is_complete AND EmployeeID IS NOT NULL AND ShipVia IS NOT NULL
        AND OrderDate IS NOT NULL AND Freight IS NOT NULL
),
buyers AS (
    SELECT CustomerID, CompanyName AS Client, Country AS Pays FROM customers
),
goods AS (
    SELECT ProductID, ProductName AS Produit,
        coalesce(CategoryName, 'Catégorie non définie') AS Categorie
    FROM products LEFT JOIN categories USING (CategoryID)
),
named_sales AS (
    SELECT * FROM sales JOIN buyers USING (CustomerID) JOIN goods USING (ProductID)
),
sales_on_both_axes AS (
    SELECT 'order' AS time_axis, * FROM named_sales
    UNION ALL
    SELECT 'load', * REPLACE (2024 AS Annee, 8 AS Mois) FROM named_sales
),
months AS (
    SELECT unnest(range(1, 13))::INT AS Mois,
        unnest(['janvier', 'février', 'mars', 'avril', 'mai', 'juin', 'juillet', 'août',
            'septembre', 'octobre', 'novembre', 'décembre']) AS NomMois
),
product_candidates AS (
    SELECT p.*, CategoryName, s.CompanyName AS SupplierName
    FROM products p
    LEFT JOIN categories c ON c.CategoryID = p.CategoryID
    LEFT JOIN suppliers s ON s.SupplierID = p.SupplierID
),
widths (column_name, width) AS (
    VALUES ('Extension', 4), ('CustomerID', 5), ('FirstName', 10), ('PostalCode', 10),
        ('City', 15), ('Region', 15), ('Country', 15), ('LastName', 20), ('QuantityPerUnit', 20),
        ('Phone', 24), ('Fax', 24), ('HomePhone', 24), ('TitleOfCourtesy', 25),
        ('ContactName', 30), ('ContactTitle', 30), ('Title', 30), ('CompanyName', 40),
        ('ProductName', 40), ('SupplierName', 40), ('CategoryName', 40), ('Address', 60)
),
member_texts (table_name, record_key, column_name, text) AS (
    FROM (SELECT 'Dim_Client' AS t, CustomerID AS k, * FROM customers)
        UNPIVOT (text FOR c IN (CustomerID, CompanyName, ContactName, ContactTitle, Address, City,
            Region, PostalCode, Country, Phone, Fax))
    SELECT t, k, c, text
    UNION ALL
    FROM product_candidates
        UNPIVOT (text FOR c IN (ProductName, SupplierName, CategoryName, QuantityPerUnit))
    SELECT 'Dim_Produit', ProductID::VARCHAR, c, text
    UNION ALL
    FROM employees
        UNPIVOT (text FOR c IN (LastName, FirstName, Title, TitleOfCourtesy, Address, City, Region,
            PostalCode, Country, HomePhone, Extension))
    SELECT 'Dim_Employe', EmployeeID::VARCHAR, c, text
    UNION ALL
    FROM shippers UNPIVOT (text FOR c IN (CompanyName, Phone))
    SELECT 'Dim_Transporteur', ShipperID::VARCHAR, c, text
),
member_faults AS (
    SELECT table_name, record_key, column_name, 'too_wide' AS reason
    FROM member_texts JOIN widths USING (column_name)
    WHERE length(regexp_replace(text, '[\x{10000}-\x{10FFFF}]', '..', 'g')) > width
    UNION ALL
    SELECT 'Dim_Produit', ProductID::VARCHAR, 'UnitPrice', 'missing'
    FROM products WHERE UnitPrice IS NULL
),
loaded_customers AS (
    FROM customers
    ANTI JOIN member_faults ON table_name = 'Dim_Client' AND record_key = CustomerID
),
loaded_products AS (
    FROM product_candidates
    ANTI JOIN member_faults ON table_name = 'Dim_Produit' AND record_key = ProductID::VARCHAR
),
loaded_employees AS (
    FROM employees
    ANTI JOIN member_faults ON table_name = 'Dim_Employe' AND record_key = EmployeeID::VARCHAR
),
loaded_shippers AS (
    FROM shippers
    ANTI JOIN member_faults ON table_name = 'Dim_Transporteur' AND record_key = ShipperID::VARCHAR
),
latest_customer_changes AS (
    FROM customer_updates
    QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY ChangedAt DESC, ChangeID DESC) = 1
),
latest_order_changes AS (
    FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY OrderID ORDER BY ChangedAt DESC, ChangeID DESC) = 1
),
changed_headers AS (
    SELECT *, NULL::BIGINT AS ChangeID
    FROM order_headers ANTI JOIN order_updates USING (OrderID)
    UNION ALL BY NAME
    SELECT * EXCLUDE (ChangedAt, Operation) FROM latest_order_changes WHERE Operation <> 'D'
),
-- The fact's candidates, from the headers as extracted and from the headers after their changes.
fact_candidates AS (
    SELECT *,
        list_filter([
            CASE WHEN EmployeeID IS NULL THEN ['EmployeeID', 'missing'] END,
            CASE WHEN ShipVia IS NULL THEN ['ShipVia', 'missing'] END,
            CASE WHEN OrderDate IS NULL THEN ['OrderDate', 'missing'] END,
            CASE WHEN Freight IS NULL THEN ['Freight', 'missing'] END,
            CASE WHEN Quantity IS NULL THEN ['Quantity', 'missing'] END,
            CASE WHEN UnitPrice IS NULL THEN ['UnitPrice', 'missing'] END,
            CASE WHEN isfinite(Discount) IS NOT TRUE THEN ['Discount', 'missing'] END,
            CASE WHEN length(regexp_replace(CustomerID, '[\x{10000}-\x{10FFFF}]', '..', 'g')) > 5
                THEN ['CustomerID', 'too_wide'] END,
            CASE WHEN is_complete AND TRY_CAST(amount AS DECIMAL(19, 4)) IS NULL
                THEN ['MontantVente', 'out_of_range'] END
        ], lambda fault: fault IS NOT NULL) AS faults
    FROM priced_lines
    JOIN (
        SELECT 'extracted' AS headers, * FROM order_headers
        UNION ALL BY NAME
        SELECT 'changed' AS headers, * FROM changed_headers
    ) USING (OrderID)
),
fact_versions AS (
    SELECT headers, CustomerID, ProductID, strftime(OrderDate, '%Y%m%d')::INT AS TempsID,
        EmployeeID, ShipVia AS ShipperID, Quantity AS Quantite, UnitPrice AS PrixUnitaire,
        Discount AS Remise, TRY_CAST(amount AS DECIMAL(19, 4)) AS MontantVente,
        Freight AS FraisTransport,
        if(Freight >= 500, round(Freight * 0.1, 4), 0)::DECIMAL(19, 4) AS TaxeTransport,
        ShippedDate IS NOT NULL AS EstLivree,
        coalesce(floor((epoch_us(ShippedDate) - epoch_us(RequiredDate)) / 86400e6), 0)::INT
            AS DelaiLivraison,
        OrderID,
        if(ChangeID IS NULL, TIMESTAMP '2024-08-15 12:00:00', TIMESTAMP '2024-10-01 00:00:00')
            AS DateChargement,
        'Python_ETL_v1.0' AS SourceSystem
    FROM fact_candidates WHERE len(faults) = 0
),
loaded_fact AS (
    SELECT * EXCLUDE (headers) FROM fact_versions WHERE headers = 'extracted'
),
accounts AS (
    SELECT CustomerID AS id, nullif(lower(trim(CompanyName, ' ')), '') AS name,
        nullif(lower(trim(PostalCode, ' ')), '') AS code,
        nullif(lower(trim(Country, ' ')), '') AS land,
        if(regexp_matches(Phone, '[1-9]'), regexp_replace(Phone, '[^0-9]', '', 'g'), NULL) AS digits
    FROM customers
),
account_links AS (
    SELECT a.id AS one, b.id AS other FROM accounts a JOIN accounts b USING (name, code, land)
    UNION
    SELECT a.id, b.id FROM accounts a JOIN accounts b USING (digits)
),
account_reach (id, reached) AS (
    SELECT id, id FROM accounts
    UNION
    SELECT id, other FROM account_reach JOIN account_links ON one = reached
),
account_groups AS (
    SELECT id AS CustomerID, min(reached) AS master_id, count(*) AS group_size
    FROM account_reach GROUP BY id
),
load_counts (table_name, rows_extracted, rows_loaded) AS (
    SELECT 'Dim_Client', (SELECT count(*) FROM customers), count(*) FROM loaded_customers
    UNION ALL
    SELECT 'Dim_Produit', (SELECT count(*) FROM products), count(*) FROM loaded_products
    UNION ALL
    SELECT 'Dim_Employe', (SELECT count(*) FROM employees), count(*) FROM loaded_employees
    UNION ALL
    SELECT 'Dim_Transporteur', (SELECT count(*) FROM shippers), count(*) FROM loaded_shippers
    UNION ALL
    SELECT 'Fact_Ventes', (SELECT count(*) FROM order_lines), count(*) FROM loaded_fact
)
