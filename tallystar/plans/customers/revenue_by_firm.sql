SELECT master_id, Client, Pays, group_size, sum(amount)::DECIMAL(29, 4) AS ChiffreAffaires,
    count(DISTINCT OrderID) AS NombreCommandes
FROM sales JOIN account_groups USING (CustomerID) JOIN buyers ON buyers.CustomerID = master_id
GROUP BY ALL
