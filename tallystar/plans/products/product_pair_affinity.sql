WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY ProductID) AS orders
    FROM (SELECT DISTINCT OrderID, ProductID FROM order_details WHERE Quantity > 0)
)
SELECT a.ProductID AS product_a, b.ProductID AS product_b, count(*) AS pair_orders,
    a.orders AS orders_a, b.orders AS orders_b,
    count(*) / a.orders AS confidence_ab, count(*) / b.orders AS confidence_ba,
    count(*) * (SELECT count(DISTINCT OrderID) FROM baskets) / (a.orders * b.orders) AS lift
FROM baskets a JOIN baskets b ON a.OrderID = b.OrderID AND a.ProductID < b.ProductID
GROUP BY a.ProductID, b.ProductID, a.orders, b.orders
HAVING count(*) >= 3
