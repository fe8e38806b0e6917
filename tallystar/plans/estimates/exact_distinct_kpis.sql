SELECT if(grouping(Pays) = 1, 'total', 'country') AS level, Pays, count(*) AS line_count,
    count(DISTINCT OrderID) AS orders, count(DISTINCT CustomerID) AS customers,
    count(DISTINCT ProductID) AS products
FROM named_sales
GROUP BY ROLLUP (Pays)
