WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (
        SELECT CustomerID, date_trunc('month', min(OrderDate))::DATE AS cohort_month
        FROM sales WHERE CustomerID IS NOT NULL GROUP BY CustomerID
    )
)
SELECT cohort_month,
    ((Annee - year(cohort_month)) * 12 + Mois - month(cohort_month))::INT AS months_since,
    cohort_size, count(DISTINCT CustomerID) AS active_customers,
    active_customers / cohort_size AS retention, sum(amount)::DECIMAL(29, 4) AS ChiffreAffaires
FROM sales JOIN cohorts USING (CustomerID)
GROUP BY cohort_month, months_since, cohort_size
