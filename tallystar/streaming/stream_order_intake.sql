SELECT period_start, ShipVia AS ShipperID, count(*) AS entry_count,
    coalesce(sum(Freight), 0)::DECIMAL(29, 4) AS FraisTransport
FROM (
    SELECT *,
        time_bucket(INTERVAL 6 HOUR, ChangedAt) - to_hours(unnest([0, 6, 12, 18])) AS period_start
    FROM (SELECT DISTINCT * FROM order_updates WHERE Operation = 'I')
)
GROUP BY ALL
