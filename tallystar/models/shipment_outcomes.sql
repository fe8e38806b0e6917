SELECT OrderID, ShippedDate >= RequiredDate + INTERVAL 24 HOUR AS is_late
FROM order_headers
WHERE RequiredDate IS NOT NULL AND OrderDate >= '2024-01-01'
