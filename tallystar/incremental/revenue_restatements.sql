WITH versions AS (
    SELECT version, OrderID, (year(OrderDate) * 100 + month(OrderDate))::INT AS order_month,
        sum(amount) AS revenue
    FROM priced_lines
    JOIN (
        SELECT -1 AS version, * FROM order_headers
        UNION ALL BY NAME
        SELECT 1 AS version, * FROM changed_headers
    ) USING (OrderID)
    WHERE is_complete AND EmployeeID IS NOT NULL AND ShipVia IS NOT NULL
        AND OrderDate IS NOT NULL AND Freight IS NOT NULL
    GROUP BY ALL
),
movements AS (
    SELECT *,
        CASE WHEN count(*) OVER (PARTITION BY OrderID) = 2
                THEN if(version = 1, 'moved_in', 'moved_out')
            WHEN version = 1
                THEN if(OrderID IN (SELECT OrderID FROM order_headers), 'repaired', 'arrived')
            ELSE if(OrderID IN (SELECT OrderID FROM changed_headers), 'invalidated', 'cancelled')
        END AS cause
    FROM versions
    QUALIFY count(*) OVER (PARTITION BY OrderID, order_month) = 1
)
SELECT order_month, cause, count(*) AS order_count,
    sum(version * revenue)::DECIMAL(29, 4) AS revenue_change
FROM movements
GROUP BY ALL
