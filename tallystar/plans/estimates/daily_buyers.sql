SELECT OrderDate::DATE AS order_day, list(CustomerID) AS buyer_of_each_order
FROM order_headers
WHERE OrderDate IS NOT NULL AND CustomerID IS NOT NULL
GROUP BY ALL
