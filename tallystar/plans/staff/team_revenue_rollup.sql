WITH RECURSIVE teams (head, member) AS (
    SELECT EmployeeID, EmployeeID FROM employees
    UNION
    SELECT head, EmployeeID FROM teams JOIN employees ON ReportsTo = member
)
SELECT head AS EmployeeID, count(*) AS team_size,
    coalesce(sum(revenue) FILTER (member = head), 0)::DECIMAL(29, 4) AS own_revenue,
    coalesce(sum(revenue), 0)::DECIMAL(29, 4) AS team_revenue
FROM teams
LEFT JOIN (SELECT EmployeeID AS member, sum(amount) AS revenue FROM sales GROUP BY 1) USING (member)
GROUP BY head
