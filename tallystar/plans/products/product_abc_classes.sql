WITH totals AS (
    SELECT ProductID, coalesce(sum(amount), 0)::DECIMAL(29, 4) AS ChiffreAffaires,
        greatest(ChiffreAffaires, 0) AS gain
    FROM products LEFT JOIN sales USING (ProductID) GROUP BY ProductID
),
running AS (
    SELECT *, row_number() OVER best_first AS sort_position, sum(gain) OVER best_first AS so_far,
        sum(gain) OVER () AS total
    FROM totals
    WINDOW best_first AS (ORDER BY ChiffreAffaires DESC, ProductID)
)
SELECT ProductID, ChiffreAffaires, sort_position,
    so_far::DOUBLE / nullif(total, 0) AS cumulative_share,
    CASE WHEN (so_far - gain) * 100 < total * 80 THEN 'A'
        WHEN (so_far - gain) * 100 < total * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM running
