WITH demand AS (
    SELECT OrderID, ProductID, RequiredDate, sum(Quantity)::BIGINT AS wanted_units
    FROM order_details JOIN order_headers USING (OrderID)
    WHERE Quantity > 0 AND ShippedDate IS NULL
    GROUP BY ALL
),
queued AS (
    SELECT OrderID, ProductID, wanted_units, greatest(UnitsInStock::BIGINT, 0) AS stock,
        stock + greatest(UnitsOnOrder, 0) AS supply,
        sum(wanted_units) OVER (PARTITION BY ProductID ORDER BY RequiredDate NULLS LAST, OrderID)
            AS so_far
    FROM demand LEFT JOIN products USING (ProductID)
),
allotted AS (
    SELECT OrderID, ProductID, wanted_units,
        (least(so_far, stock) - least(so_far - wanted_units, stock))::BIGINT AS from_stock,
        (least(so_far, supply) - least(so_far - wanted_units, supply) - from_stock)::BIGINT
            AS from_awaited,
        wanted_units - from_stock - from_awaited AS short_units
    FROM queued
)
SELECT *, CASE
    WHEN bool_or(short_units > 0) OVER (PARTITION BY OrderID) THEN 'short'
    WHEN bool_or(from_awaited > 0) OVER (PARTITION BY OrderID) THEN 'waiting'
    ELSE 'ready'
END AS order_status
FROM allotted
