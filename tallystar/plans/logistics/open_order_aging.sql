SELECT OrderID, CustomerID, Client, sum(amount)::DECIMAL(29, 4) AS ChiffreAffaires,
    floor((epoch_us(TIMESTAMP '2024-08-15 12:00:00') - epoch_us(RequiredDate)) / 86400e6)::INT
        AS days_overdue,
    CASE WHEN days_overdue IS NULL THEN 'no_due_date' WHEN days_overdue <= 0 THEN 'not_late'
        WHEN days_overdue <= 30 THEN '1_30' WHEN days_overdue <= 90 THEN '31_90' ELSE 'over_90'
    END AS age_band
FROM sales LEFT JOIN buyers USING (CustomerID)
WHERE ShippedDate IS NULL
GROUP BY OrderID, CustomerID, Client, RequiredDate
