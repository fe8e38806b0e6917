SELECT OrderID, Freight FROM order_headers WHERE Freight IS NULL OR OrderDate >= '2024-01-01'
