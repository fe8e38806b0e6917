WITH RECURSIVE baskets AS (
    SELECT DISTINCT OrderID, ProductID FROM order_details WHERE Quantity > 0
),
occurrences (OrderID, items) AS (
    SELECT OrderID, [ProductID] FROM baskets
    UNION ALL
    SELECT o.OrderID, list_append(items, ProductID)
    FROM occurrences o JOIN baskets b ON b.OrderID = o.OrderID AND ProductID > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, ProductID) >= 20
)
SELECT array_to_string(items, ',') AS product_ids, len(items)::INT AS set_size,
    count(*) AS basket_count, count(*) / (SELECT count(DISTINCT OrderID) FROM baskets) AS support
FROM occurrences
WHERE len(items) > 1
GROUP BY items
