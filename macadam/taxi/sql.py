"""Reference DuckDB SQL for the taxi analyses, run against views named after the raw tables.

The tests compare the output of the Spark jobs with the results of these queries.
"""

VALID_TRIPS_CTE = """
WITH
possible AS (
    SELECT * FROM taxi_trips
    WHERE dropoff_at > pickup_at
        AND trip_distance > 0 AND isfinite(trip_distance)
        AND fare_amount >= 0 AND isfinite(fare_amount)
        AND tip_amount >= 0 AND isfinite(tip_amount)
        AND total_amount >= 0 AND isfinite(total_amount)),
trips AS (SELECT DISTINCT *, fare_amount / trip_distance AS fare_per_km FROM possible)
"""

TRIP_MEASURES = f"""{VALID_TRIPS_CTE}
SELECT pickup_at, pulocationid, dolocationid,
    date_diff('microsecond', pickup_at, dropoff_at) / 60e6 AS duration_min,
    fare_per_km,
    100 * tip_amount / nullif(fare_amount, 0) AS tip_pct,
    CASE WHEN trip_distance < 2 THEN 'short' WHEN trip_distance < 10 THEN 'medium' ELSE 'long' END
        AS length_class
FROM trips
"""

TRIPS_WITH_ZONES = """
SELECT pickup_at, pulocationid, dolocationid, file_month,
    a.borough AS pickup_borough, a.zone_name AS pickup_zone,
    b.borough AS dropoff_borough, b.zone_name AS dropoff_zone
FROM taxi_trips
LEFT JOIN taxi_zones a ON a.locationid = pulocationid
LEFT JOIN taxi_zones b ON b.locationid = dolocationid
"""

TOP_ROUTES = f"""{VALID_TRIPS_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, pulocationid, dolocationid)::INT AS position,
    pulocationid, dolocationid, a.zone_name AS pickup_zone, b.zone_name AS dropoff_zone,
    count(*) AS n_trips
FROM trips
LEFT JOIN taxi_zones a ON a.locationid = pulocationid
LEFT JOIN taxi_zones b ON b.locationid = dolocationid
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid, pickup_zone, dropoff_zone QUALIFY position <= 10
"""

REVENUE_BY_WEEKDAY_HOUR = f"""{VALID_TRIPS_CTE}
SELECT strftime(pickup_at, '%a') AS weekday, hour(pickup_at)::INT AS hour, count(*) AS n_trips,
    sum(total_amount) AS revenue, avg(total_amount) AS mean_revenue
FROM trips GROUP BY ALL
"""

ZONE_TIP_RANKING = f"""{VALID_TRIPS_CTE}
SELECT *,
    dense_rank() OVER (ORDER BY mean_tip DESC)::INT AS rank_overall,
    dense_rank() OVER (PARTITION BY borough ORDER BY mean_tip DESC)::INT AS rank_in_borough
FROM (
    SELECT locationid, borough, zone_name, count(*) AS n_trips,
        sum((tip_amount::TEXT::DECIMAL(18, 2) * 100)::BIGINT) / count(*) / 100 AS mean_tip
    FROM trips JOIN taxi_zones ON locationid = pulocationid GROUP BY ALL)
"""

MONTHLY_TREND = f"""{VALID_TRIPS_CTE},
months AS (
    SELECT date_trunc('month', pickup_at)::DATE AS month, count(*) AS n_trips,
        sum(total_amount) AS revenue
    FROM trips GROUP BY month)
SELECT m.*, p.revenue AS previous_revenue, 100 * m.revenue / nullif(p.revenue, 0) AS pct_of_previous
FROM months m LEFT JOIN months p ON p.month = m.month - INTERVAL 1 MONTH
"""

HOURLY_REVENUE = f"""{VALID_TRIPS_CTE}
SELECT date_trunc('hour', pickup_at) AS hour_start, borough, count(*) AS n_trips,
    sum(total_amount) AS revenue
FROM possible LEFT JOIN taxi_zones ON locationid = pulocationid GROUP BY ALL
"""

UNUSUAL_FARES = f"""{VALID_TRIPS_CTE}
SELECT pickup_at, pulocationid, fare_amount, trip_distance, fare_per_km, q1, q3,
    CASE WHEN fare_per_km < q1 - 1.5 * (q3 - q1) THEN 'low'
        WHEN fare_per_km > q3 + 1.5 * (q3 - q1) THEN 'high' END AS side
FROM trips JOIN (
    SELECT pulocationid AS zone_id,
        quantile_cont(fare_per_km, 0.25) AS q1, quantile_cont(fare_per_km, 0.75) AS q3
    FROM trips GROUP BY zone_id
) ON zone_id IS NOT DISTINCT FROM pulocationid
WHERE side IS NOT NULL
"""

_TIP_MODEL = f"""{VALID_TRIPS_CTE},
samples AS (
    SELECT *, trip_distance AS x, fare_amount AS z, tip_amount AS y,
        pickup_at < '2024-06-01' AS trains
    FROM trips),
model AS (
    SELECT
        CASE WHEN min(x) < max(x) AND min(z) < max(z) AND 1 - abs(corr(x, z)) >= 1e-12
            THEN var_pop(x) * var_pop(z) - covar_pop(x, z) ** 2 END AS determinant,
        (covar_pop(x, y) * var_pop(z) - covar_pop(z, y) * covar_pop(x, z)) / determinant AS a,
        (covar_pop(z, y) * var_pop(x) - covar_pop(x, y) * covar_pop(x, z)) / determinant AS b,
        avg(y) - a * avg(x) - b * avg(z) AS c
    FROM samples WHERE trains),
predicted AS (SELECT *, c + a * x + b * z AS predicted_tip FROM samples, model)
"""

TIP_REGRESSION = f"""{_TIP_MODEL}
SELECT count(*) FILTER (trains) AS n_train, count(*) FILTER (NOT trains) AS n_test,
    min(c) AS intercept, min(a) AS coef_distance, min(b) AS coef_fare,
    sqrt(avg((predicted_tip - y) ** 2) FILTER (trains)) AS rmse_train,
    sqrt(avg((predicted_tip - y) ** 2) FILTER (NOT trains)) AS rmse_test
FROM predicted
"""

TIP_PREDICTIONS = f"""{_TIP_MODEL}
SELECT pickup_at, pulocationid, trip_distance, fare_amount, tip_amount, predicted_tip
FROM predicted WHERE NOT trains
"""
