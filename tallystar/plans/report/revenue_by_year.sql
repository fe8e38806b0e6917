SELECT time_axis, Annee, sum(amount)::DECIMAL(29, 4) AS ChiffreAffaires
FROM sales_on_both_axes
GROUP BY ALL
