-- Each customer's revenue in the 30 weeks before and the 30 weeks after the training cutoff.
SELECT CustomerID, sum(if(Annee < 2024, amount, 0))::DOUBLE AS revenue_before,
    sum(if(Annee = 2024, amount, 0))::DOUBLE AS revenue_after
FROM sales
WHERE OrderDate >= DATE '2024-01-01' - 210 AND OrderDate < DATE '2024-01-01' + 210
GROUP BY ALL
