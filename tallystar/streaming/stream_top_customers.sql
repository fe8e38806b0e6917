SELECT Pays,
    row_number() OVER (PARTITION BY Pays ORDER BY sum(amount) DESC, Client)::INT AS sort_position,
    Client, sum(amount)::DECIMAL(29, 4) AS ChiffreAffaires
FROM named_sales
GROUP BY Pays, Client
QUALIFY sort_position <= 10
