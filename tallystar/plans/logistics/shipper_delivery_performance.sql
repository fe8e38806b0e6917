SELECT ShipVia AS ShipperID, year(OrderDate)::INT AS Annee, month(OrderDate)::INT AS Mois,
    CompanyName AS shipper_name, count(*) AS order_count, count(ShippedDate) AS shipped_count,
    count(*) FILTER (delay > 0) AS late_count, avg(delay) AS mean_delay,
    list_sort(list(delay))[(9 * count(delay) + 9) // 10] AS p90_delay,
    coalesce(sum(Freight), 0)::DECIMAL(29, 4) AS FraisTransport,
    sum(if(Freight >= 500, round(Freight * 0.1, 4), 0))::DECIMAL(29, 4) AS TaxeTransport
FROM (
    SELECT *, floor((epoch_us(ShippedDate) - epoch_us(RequiredDate)) / 86400e6)::INT AS delay
    FROM order_headers WHERE OrderDate IS NOT NULL
)
LEFT JOIN shippers ON shippers.ShipperID = ShipVia
GROUP BY 1, 2, 3, 4
