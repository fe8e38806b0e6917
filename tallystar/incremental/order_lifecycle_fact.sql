WITH entries AS (
    SELECT *, row_number() OVER (PARTITION BY OrderID ORDER BY ChangedAt, ChangeID NULLS LAST) AS step
    FROM (
        SELECT OrderID, ChangedAt, ChangeID, Operation, RequiredDate, ShippedDate FROM order_updates
        UNION
        SELECT OrderID, TIMESTAMP '2024-08-15 12:00:00', NULL, 'U', RequiredDate, ShippedDate
        FROM order_headers
    )
),
histories AS (
    SELECT OrderID, list(entries ORDER BY step) AS steps,
        [entry FOR entry IN steps IF entry['Operation'] <> 'D'] AS versions
    FROM entries GROUP BY OrderID
),
milestones AS (
    SELECT OrderID,
        if(steps[1].Operation = 'I', steps[1].ChangedAt, NULL) AS entered_at,
        if(steps[-1].Operation = 'D', steps[-1].ChangedAt, NULL) AS cancelled_at,
        [version['RequiredDate'] FOR version IN versions] AS dues,
        list_any_value(dues) AS first_due,
        versions[-1].ShippedDate AS ShippedDate
    FROM histories
)
SELECT OrderID,
    if(cancelled_at IS NOT NULL, 'cancelled', if(ShippedDate IS NULL, 'open', 'shipped')) AS status,
    entered_at, cancelled_at, first_due, dues[-1] AS RequiredDate, ShippedDate,
    len([n FOR n IN range(1, len(dues)) IF dues[n + 1] > dues[n]]) AS postponements,
    coalesce(floor((epoch_us(ShippedDate) - epoch_us(dues[-1])) / 86400e6), 0)::INT AS DelaiLivraison,
    coalesce(floor((epoch_us(ShippedDate) - epoch_us(first_due)) / 86400e6), 0)::INT
        AS first_due_delay
FROM milestones
