SELECT strftime(day, '%Y%m%d')::INT AS TempsID, day::DATE AS DateJour, year(day)::INT AS Annee,
    quarter(day)::INT AS Trimestre, Mois, NomMois, dayofmonth(day)::INT AS Jour,
    isodow(day)::INT AS JourSemaine
FROM (
    SELECT unnest(range(
        date_trunc('year', min(OrderDate)),
        date_trunc('year', max(OrderDate)) + INTERVAL 1 YEAR,
        INTERVAL 1 DAY
    )) AS day
    FROM order_headers
)
JOIN months ON Mois = month(day)
