WITH classified (outcome, OrderID, amount) AS (
    SELECT 'no_header', OrderID, amount FROM priced_lines ANTI JOIN order_headers USING (OrderID)
    UNION ALL
    SELECT
        CASE WHEN len(faults) > 0 THEN 'quarantined'
            WHEN c.CustomerID IS NULL THEN 'no_customer'
            WHEN p.ProductID IS NULL THEN 'no_product'
            ELSE 'reported'
        END,
        OrderID, amount
    FROM fact_candidates f
    LEFT JOIN loaded_customers c ON c.CustomerID = f.CustomerID
    LEFT JOIN loaded_products p ON p.ProductID = f.ProductID
    WHERE headers = 'extracted'
)
SELECT outcome, count(OrderID) AS line_count, count(DISTINCT OrderID) AS order_count,
    coalesce(sum(TRY_CAST(amount AS DECIMAL(19, 4))), 0)::DECIMAL(29, 4) AS amount
FROM unnest(['no_header', 'quarantined', 'no_customer', 'no_product', 'reported']) o (outcome)
LEFT JOIN classified USING (outcome)
GROUP BY outcome
