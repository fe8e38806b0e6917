SELECT OrderID, ProductID, UnitPrice, median_price,
    if(UnitPrice > median_price, 'high', 'low') AS direction
FROM order_details
JOIN (
    SELECT ProductID, list_sort(list(UnitPrice))[(count(*) + 1) // 2] AS median_price
    FROM order_details WHERE UnitPrice > 0 GROUP BY ProductID
) USING (ProductID)
WHERE UnitPrice > 0 AND (UnitPrice > 3 * median_price OR 3 * UnitPrice < median_price)
