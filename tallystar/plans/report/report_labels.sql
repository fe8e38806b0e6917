WITH totals AS (
    SELECT (coalesce(sum(amount), 0) * 10000)::HUGEINT AS units,
        count(DISTINCT (OrderID, Client, Pays, Produit, Categorie)) AS orders
    FROM named_sales
),
amounts AS (
    SELECT unnest(['revenue', 'basket']) AS figure, units, unnest([1, greatest(orders, 1)]) AS per
    FROM totals
),
labels AS (
    SELECT figure, (abs(units) + 50 * per) // (100 * per) AS cents,
        reverse(regexp_replace(reverse((cents // 100)::VARCHAR), '(...)', '\1,', 'g')) AS euros,
        if(units < 0 AND cents > 0, '-', '') || ltrim(euros, ',')
            || printf('.%02d €', (cents % 100)::INT) AS label
    FROM amounts
)
SELECT (SELECT label FROM labels WHERE figure = 'revenue') AS revenue_label,
    format('{:,}', orders) AS orders_label,
    (SELECT label FROM labels WHERE figure = 'basket') AS basket_label,
    (SELECT Client FROM named_sales GROUP BY 1 ORDER BY sum(amount) DESC, 1 LIMIT 1)[:15] || '...'
        AS customer_label,
    '15/08/2024 12:00' AS updated_label
FROM totals
