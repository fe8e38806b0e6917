SELECT ProductID, count(*) AS line_count FROM order_details GROUP BY ALL
