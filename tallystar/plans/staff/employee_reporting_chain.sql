WITH RECURSIVE chains (EmployeeID, status, id_path) AS (
    SELECT e.EmployeeID, if(e.ReportsTo IS NULL, 'rooted', 'dangling'), [e.EmployeeID]
    FROM employees e ANTI JOIN employees manager ON manager.EmployeeID = e.ReportsTo
    UNION ALL
    SELECT e.EmployeeID, status, list_append(id_path, e.EmployeeID)
    FROM chains JOIN employees e ON e.ReportsTo = chains.EmployeeID
)
SELECT EmployeeID, coalesce(status, 'loop') AS status, id_path[1] AS top_id,
    (len(id_path) - 1)::INT AS depth, id_path
FROM employees LEFT JOIN chains USING (EmployeeID)
