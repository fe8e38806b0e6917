WITH dated AS (
    SELECT ShipVia, OrderDate::DATE AS ordered, RequiredDate::DATE AS due,
        coalesce(ShippedDate::DATE, DATE 'infinity') AS shipped
    FROM order_headers WHERE OrderDate IS NOT NULL
),
grid AS (
    SELECT ShipperID,
        unnest((SELECT generate_series(min(ordered), max(ordered), INTERVAL 1 DAY) FROM dated))
            ::DATE AS backlog_day
    FROM (SELECT DISTINCT ShipVia AS ShipperID FROM dated)
)
SELECT ShipperID, backlog_day, count(ordered) AS open_orders,
    count(*) FILTER (due < backlog_day) AS overdue_orders
FROM grid
LEFT JOIN dated
    ON ShipVia IS NOT DISTINCT FROM ShipperID AND ordered <= backlog_day AND backlog_day < shipped
GROUP BY ALL
