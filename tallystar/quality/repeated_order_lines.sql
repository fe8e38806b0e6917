SELECT OrderID, ProductID, count(*) AS row_count,
    count(*) FILTER (nth = 1) AS variant_count, count(*) FILTER (nth > 1) AS surplus_rows,
    coalesce(sum(Quantity) FILTER (nth > 1), 0)::BIGINT AS surplus_quantity
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY OrderID, ProductID, UnitPrice, Quantity, Discount) AS nth
    FROM order_details
)
GROUP BY OrderID, ProductID
HAVING count(*) > 1
