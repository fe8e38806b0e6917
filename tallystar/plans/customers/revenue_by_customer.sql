SELECT Client, sum(amount)::DECIMAL(29, 4) AS ChiffreAffaires,
    rank() OVER (ORDER BY sum(amount) DESC) AS revenue_rank,
    sum(amount)::DOUBLE / nullif(sum(sum(amount)) OVER (), 0) AS share
FROM named_sales
GROUP BY Client
