SELECT Annee, count(*) AS orders, sum(revenue) AS total, sum(pow(revenue, 2)) AS squares
FROM (SELECT Annee, OrderID, sum(amount) AS revenue FROM sales GROUP BY ALL)
GROUP BY ALL
