-- Amounts are in whole ten-thousandths, so that every division can be rounded exactly.
WITH yearly AS (
    SELECT Categorie, ProductID, Annee, sum(Quantity) AS q, (sum(amount) * 10000)::HUGEINT AS r
    FROM sales JOIN goods USING (ProductID) GROUP BY ALL
),
paired AS (
    SELECT Categorie, Annee, this.q IS NOT NULL AS sold,
        coalesce(prior.q, 0) AS q0, coalesce(prior.r, 0) AS r0,
        coalesce(this.q, 0) AS q1, coalesce(this.r, 0) AS r1,
        q0 > 0 AND q1 > 0 AS comparable, (q1 - q0) * r0 AS volume, r1 * q0 - q1 * r0 AS price
    FROM yearly this
    FULL JOIN (SELECT * REPLACE (Annee + 1 AS Annee) FROM yearly) prior
        USING (Categorie, ProductID, Annee)
),
effects AS (
    SELECT Categorie, Annee, sum(r1) AS ChiffreAffaires, sum(r0) AS previous_revenue,
        sum(if(comparable, sign(volume) * ((2 * abs(volume) + q0) // (2 * q0)), 0))
            AS volume_effect,
        sum(if(comparable, sign(price) * ((2 * abs(price) + q0) // (2 * q0)), 0)) AS price_effect,
        sum(if(comparable, 0, r1 - r0)) AS range_effect
    FROM paired
    GROUP BY Categorie, Annee
    HAVING bool_or(sold)
)
SELECT Categorie, Annee,
    (COLUMNS(* EXCLUDE (Categorie, Annee))::DECIMAL(30, 0) * 0.0001)::DECIMAL(29, 4)
FROM effects
