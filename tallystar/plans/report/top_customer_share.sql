SELECT row_number() OVER (ORDER BY ChiffreAffaires DESC, Client)::INT AS sort_position, *,
    ChiffreAffaires::DOUBLE / nullif(sum(ChiffreAffaires) OVER (), 0) AS share
FROM (
    SELECT Client, sum(amount)::DECIMAL(29, 4) AS ChiffreAffaires
    FROM named_sales GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
)
