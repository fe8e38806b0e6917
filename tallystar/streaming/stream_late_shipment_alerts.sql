SELECT DISTINCT OrderID, RequiredDate, ShippedDate,
    ((epoch_us(ShippedDate) - epoch_us(RequiredDate)) // 86400000000)::INT AS DelaiLivraison
FROM order_updates
WHERE Operation <> 'D' AND ShippedDate >= RequiredDate + INTERVAL 24 HOUR
