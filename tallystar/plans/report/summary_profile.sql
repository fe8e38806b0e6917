SELECT time_axis, min(Annee) AS first_year, max(Annee) AS last_year,
    count(DISTINCT Client) AS customer_names, count(DISTINCT Produit) AS product_names,
    count(Annee) AS summary_rows
FROM (VALUES ('load'), ('order')) axes (time_axis)
LEFT JOIN (
    SELECT DISTINCT time_axis, Annee, Mois, Client, Pays, Produit, Categorie FROM sales_on_both_axes
) USING (time_axis)
GROUP BY time_axis
