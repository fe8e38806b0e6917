SELECT CustomerID, order_count, first_order, ChangeID IS NOT NULL AS resolved, CompanyName, Country
FROM (
    SELECT CustomerID, count(*) AS order_count, min(OrderDate) AS first_order
    FROM order_headers ANTI JOIN customers USING (CustomerID)
    WHERE CustomerID IS NOT NULL
    GROUP BY CustomerID
)
LEFT JOIN (FROM latest_customer_changes WHERE Operation <> 'D') USING (CustomerID)
