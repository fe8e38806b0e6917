SELECT lower(rtrim(CompanyName, ' ')) AS client_key, sum(amount)::DECIMAL(29, 4) AS ChiffreAffaires,
    count(DISTINCT OrderID) AS NombreCommandes, count(DISTINCT c.CustomerID) AS account_count
FROM sales s JOIN customers c ON lower(rtrim(s.CustomerID, ' ')) = lower(rtrim(c.CustomerID, ' '))
GROUP BY client_key
