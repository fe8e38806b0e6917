WITH monthly AS (
    SELECT ProductID, Annee, Mois, Annee * 12 + Mois AS n, sum(amount)::DECIMAL(29, 4) AS revenue
    FROM sales GROUP BY ALL
)
SELECT this.ProductID, this.Annee, this.Mois, this.revenue AS ChiffreAffaires,
    coalesce(m.revenue, 0) AS previous_month, coalesce(y.revenue, 0) AS previous_year,
    CASE WHEN y.revenue > 0 THEN (this.revenue - y.revenue)::DOUBLE / y.revenue END
        AS yearly_growth,
    (sum(this.revenue) OVER (PARTITION BY this.ProductID, this.Annee ORDER BY this.Mois))
        ::DECIMAL(29, 4) AS year_to_date
FROM monthly this
LEFT JOIN monthly m ON m.ProductID = this.ProductID AND m.n = this.n - 1
LEFT JOIN monthly y ON y.ProductID = this.ProductID AND y.n = this.n - 12
