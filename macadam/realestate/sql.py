"""Reference DuckDB SQL for the property analyses, run against a view of the raw table.

The tests compare the output of the Spark jobs with the results of these queries.
"""

SALES = """
WITH sales AS (
    SELECT DISTINCT *, valeur_fonciere / surface_reelle_bati AS price_m2
    FROM mutations
    WHERE date_mutation IS NOT NULL AND valeur_fonciere > 1 AND isfinite(valeur_fonciere)
        AND surface_reelle_bati > 0)
"""

PRICE_PER_M2 = f"""{SALES}
SELECT code_departement, nom_commune, type_local, count(*) AS n_sales,
    avg(price_m2) AS mean_price, median(price_m2) AS median_price,
    sum(valeur_fonciere) / sum(surface_reelle_bati) AS pooled_price
FROM sales GROUP BY ALL
"""

COMMUNE_RANKING = f"""{SALES}
SELECT code_departement, nom_commune, count(*) AS n_sales, avg(price_m2) AS mean_price,
    dense_rank() OVER (PARTITION BY code_departement ORDER BY mean_price DESC)::INT AS rank
FROM sales WHERE code_departement IS NOT NULL AND nom_commune IS NOT NULL
GROUP BY code_departement, nom_commune QUALIFY rank <= 5
"""

MONTHLY_PRICES = f"""{SALES},
months AS (
    SELECT code_departement, date_trunc('month', date_mutation)::DATE AS month,
        count(*) AS n_sales, median(price_m2) AS median_price
    FROM sales GROUP BY ALL)
SELECT m.*, p.median_price AS previous_price,
    100 * m.median_price / p.median_price AS pct_of_previous
FROM months m LEFT JOIN months p
    ON p.code_departement IS NOT DISTINCT FROM m.code_departement
    AND p.month = m.month - INTERVAL 1 MONTH
"""

TYPE_SHARES = f"""{SALES}
SELECT code_departement, type_local, count(*) AS n_sales,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY code_departement) AS pct_of_department,
    100 * sum(count(*)) OVER (PARTITION BY type_local) / sum(count(*)) OVER () AS pct_everywhere
FROM sales GROUP BY code_departement, type_local
"""

DEED_PRICES = f"""{SALES}
SELECT id_mutation, count(*) AS n_properties, max(valeur_fonciere) AS price,
    sum(surface_reelle_bati)::BIGINT AS surface, price / surface AS price_m2,
    avg(sales.price_m2) * surface / price AS overstatement
FROM sales GROUP BY id_mutation
"""
