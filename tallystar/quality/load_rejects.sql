SELECT *, count(*) AS row_count
FROM (
    FROM member_faults
    UNION ALL
    SELECT 'Fact_Ventes', OrderID || '/' || ProductID, fault[1], fault[2]
    FROM (SELECT *, unnest(faults) AS fault FROM fact_candidates WHERE headers = 'extracted')
)
GROUP BY ALL
