"""DuckDB reference queries for the accident analyses, over views named after the raw tables.

The queries prioritize readability and correctness over performance. Tests compare the output of
the Spark jobs against their results.
"""

CLEAN_CTES = """
WITH
clean_caract AS (SELECT DISTINCT * FROM caract WHERE num_acc IS NOT NULL),
clean_lieux AS (SELECT DISTINCT * FROM lieux WHERE num_acc IS NOT NULL),
clean_vehicules AS (SELECT DISTINCT * FROM vehicules WHERE num_acc IS NOT NULL),
clean_usagers AS (SELECT DISTINCT * FROM usagers WHERE num_acc IS NOT NULL),
coordinates AS (
    SELECT *,
        CASE WHEN isfinite(y) THEN y END AS lat_number,
        CASE WHEN isfinite(x) THEN x END AS long_number
    FROM (
        SELECT *,
            try_cast(replace(lat, ',', '.') AS DOUBLE) AS y,
            try_cast(replace(long, ',', '.') AS DOUBLE) AS x
        FROM clean_caract)),
silver_caract AS (
    SELECT * EXCLUDE (x, y, lat_number, long_number) REPLACE (
        CASE WHEN y BETWEEN -22 AND 51.1 THEN y END AS lat,
        CASE WHEN x BETWEEN -178 AND 168 THEN x END AS long)
    FROM coordinates),
silver_lieux AS (
    SELECT * REPLACE (CASE WHEN vma BETWEEN 0 AND 300 THEN vma END AS vma) FROM clean_lieux),
silver_vehicules AS (FROM clean_vehicules),
silver_usagers AS (
    SELECT * REPLACE (CASE WHEN an_nais BETWEEN 1900 AND 2024 THEN an_nais END AS an_nais)
    FROM clean_usagers),
timed AS (
    SELECT *,
        CASE WHEN an BETWEEN 1000 AND 9999 THEN try(make_date(an, mois, jour)) END AS accident_date,
        strftime(accident_date, '%a') AS weekday,
        try_cast(regexp_extract(hrmn, '^ *([+-]?[0-9]+) *(:|$)', 1) AS INT) AS first_number,
        CASE WHEN first_number BETWEEN 0 AND 23 THEN first_number END AS hour
    FROM clean_caract),
latest_updates AS (
    SELECT * REPLACE (CASE WHEN an_nais BETWEEN 1900 AND 2024 THEN an_nais END AS an_nais)
    FROM usagers_updates
    WHERE num_acc IS NOT NULL AND id_usager IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY num_acc, id_usager ORDER BY issued_at DESC, update_id DESC) = 1)
"""

# CSV files and partition directories do not distinguish empty strings from nulls.
CLEAN_CTES_EMPTY_AS_NULL = CLEAN_CTES.replace(
    "SELECT DISTINCT *",
    "SELECT DISTINCT CASE WHEN COLUMNS(*)::TEXT <> '' THEN COLUMNS(*) END",
)

PCT_KILLED = "((20000 * count(*) FILTER (grav = 2) + count(*)) // (2 * count(*))) / 100"

_TABLES = ("caract", "lieux", "vehicules", "usagers")


def _union_all_tables(query_template: str) -> str:
    return " UNION ALL ".join(
        f"({query_template.format(table=table)})" for table in _TABLES
    )


ROW_COUNTS = _union_all_tables(
    "SELECT '{table}' AS table_name, count(*) AS n_rows FROM {table}"
)

CLEANING_AUDIT = _union_all_tables("""
    SELECT '{table}' AS table_name, n_rows,
        n_rows - n_distinct AS n_duplicates,
        n_keyless,
        n_duplicates + n_keyless AS n_removed,
        n_rows - n_removed AS n_clean
    FROM (SELECT count(*) AS n_rows FROM {table}),
        (SELECT count(*) AS n_distinct, count(*) FILTER (num_acc IS NULL) AS n_keyless
         FROM (SELECT DISTINCT * FROM {table}))
""")

DUPLICATE_COUNTS = f"SELECT table_name, n_duplicates FROM ({CLEANING_AUDIT})"

NULL_PROFILE = CLEAN_CTES + _union_all_tables("""
    SELECT '{table}' AS table_name, column_name, n_rows, n_rows - n_values AS n_nulls
    FROM (
        UNPIVOT (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM silver_{table})
        ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_values)
""")

BOUNDED_VALUES = f"""{CLEAN_CTES},
bounded_values AS (
    SELECT 'lat' AS column_name, lat IS NULL AS missing, lat_number AS value FROM coordinates
    UNION ALL SELECT 'long', long IS NULL, long_number FROM coordinates
    UNION ALL SELECT 'an_nais', an_nais IS NULL, an_nais FROM clean_usagers
    UNION ALL SELECT 'vma', vma IS NULL, vma FROM clean_lieux),
bounds(column_name, low, high) AS (
    VALUES ('lat', -22, 51.1), ('long', -178, 168), ('an_nais', 1900, 2024), ('vma', 0, 300))
"""

NUMERIC_SUMMARY = f"""{BOUNDED_VALUES}
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
    min(value) AS min_value, max(value) AS max_value
FROM bounds LEFT JOIN bounded_values USING (column_name)
GROUP BY column_name
"""

OUTLIER_AUDIT = f"""{BOUNDED_VALUES}
SELECT column_name,
    count(*) FILTER (missing) AS n_missing,
    count(*) FILTER (NOT missing AND value IS NULL) AS n_unreadable,
    count(*) FILTER (value < low) AS n_below,
    count(*) FILTER (value > high) AS n_above,
    count(*) FILTER (value BETWEEN low AND high) AS n_kept
FROM bounds LEFT JOIN bounded_values USING (column_name)
GROUP BY column_name
"""

GROUP_CARDINALITY = f"""{CLEAN_CTES}
SELECT (SELECT count(*) FROM clean_caract) AS n_rows,
    (SELECT count(*) FROM (SELECT DISTINCT dep FROM clean_caract)) AS n_dep_groups,
    (SELECT count(*) FROM (SELECT DISTINCT lum FROM clean_caract)) AS n_lum_groups
"""

_RELATIONSHIPS = [
    *((table, "caract", "true") for table in _TABLES[1:]),
    *(("caract", table, "true") for table in _TABLES[1:]),
    ("usagers", "vehicules", "a.id_vehicule = b.id_vehicule"),
]
ORPHAN_AUDIT = CLEAN_CTES + " UNION ALL ".join(f"""
    SELECT '{source}' AS from_table, '{target}' AS to_table, count(*) AS n_rows,
        count(*) FILTER (lost) AS n_unmatched,
        count(DISTINCT num_acc) FILTER (lost) AS n_unmatched_accidents
    FROM (
        SELECT num_acc,
            NOT EXISTS (FROM clean_{target} b WHERE a.num_acc = b.num_acc AND {extra_condition}) AS lost
        FROM clean_{source} a)
    """ for source, target, extra_condition in _RELATIONSHIPS)

_KEYS = {"caract": "NULL::TEXT", "vehicules": "id_vehicule", "usagers": "id_usager"}
KEY_CONFLICT_AUDIT = CLEAN_CTES + " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, accident AS num_acc, item_id, n_versions,
        string_agg(column_name, ',' ORDER BY cid) AS differing_columns
    FROM (
        UNPIVOT (
            SELECT num_acc AS accident, {key_expr} AS item_id, count(*) AS n_versions,
                count(DISTINCT [COLUMNS(*)])
            FROM clean_{table}
            WHERE {key_expr} IS NOT NULL OR '{table}' = 'caract'
            GROUP BY accident, item_id)
        ON COLUMNS(* EXCLUDE (accident, item_id, n_versions)) INTO NAME column_name VALUE n_values)
    JOIN pragma_table_info('{table}') ON name = column_name
    WHERE n_values > 1
    GROUP BY accident, item_id, n_versions
    """ for table, key_expr in _KEYS.items())

_CATEGORY_COLUMNS = {
    "caract": "lum agg int atm col",
    "lieux": "catr circ prof plan surf",
    "vehicules": "catv choc manv motor",
    "usagers": "catu grav sexe trajet secu1",
}
CODE_FREQUENCY_PROFILE = CLEAN_CTES + " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, "{column}" AS code, count(*) AS n,
        100 * count(*) / sum(count(*)) OVER () AS pct
    FROM clean_{table} GROUP BY "{column}"
    """ for table, columns in _CATEGORY_COLUMNS.items() for column in columns.split())

CODE_DRIFT_BY_YEAR = f"""{CLEAN_CTES},
shares AS (
    SELECT column_name, an, code,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY column_name, an) AS pct
    FROM clean_caract UNPIVOT INCLUDE NULLS (code FOR column_name IN (lum, agg, "int", atm, col))
    WHERE an IS NOT NULL GROUP BY column_name, an, code),
changes AS (
    SELECT column_name, an, now, was
    FROM (SELECT column_name, an, [code] AS code, pct AS now FROM shares)
    FULL JOIN (SELECT column_name, an + 1 AS an, [code] AS code, pct AS was FROM shares)
        USING (column_name, an, code))
SELECT column_name, an, sum(abs(coalesce(now, 0) - coalesce(was, 0))) / 2 AS pct_moved,
    count(*) - count(was) AS n_new_codes, count(*) - count(now) AS n_lost_codes
FROM changes GROUP BY column_name, an HAVING count(now) > 0 AND count(was) > 0
"""

PEOPLE_WITH_NULLS_FILLED = f"""{CLEAN_CTES}
SELECT num_acc, id_usager, catu, grav,
    coalesce(u.sexe, -1) AS sexe, coalesce(u.trajet, -1) AS trajet,
    coalesce(u.secu1, -1) AS secu1, coalesce(u.actp, '-1') AS actp,
    (u.sexe IS NULL)::INT + (u.trajet IS NULL)::INT + (u.secu1 IS NULL)::INT
        + (u.actp IS NULL)::INT AS n_filled
FROM clean_usagers u WHERE catu IS NOT NULL AND grav IS NOT NULL
"""

SUMMARY_CTES = f""",
weather AS (
    SELECT atm, count(*) AS n_people, {PCT_KILLED} AS pct_killed
    FROM clean_usagers JOIN clean_caract USING (num_acc) GROUP BY atm),
weekday_hour AS (SELECT weekday, hour, count(*) AS n_accidents FROM timed GROUP BY ALL),
department AS (
    SELECT dep, count(*) AS n_accidents, dense_rank() OVER (ORDER BY count(*) DESC)::INT AS rank
    FROM clean_caract GROUP BY dep),
summaries AS (
    SELECT analysis, atm, weekday, hour, dep, coalesce(n_people, n_accidents) AS n, pct_killed, rank
    FROM (
        SELECT 'weather' AS analysis, * FROM weather
        UNION ALL BY NAME SELECT 'weekday_hour' AS analysis, * FROM weekday_hour
        UNION ALL BY NAME SELECT 'department' AS analysis, * FROM department))
"""

FATALITY_RATE_BY_WEATHER = f"{CLEAN_CTES} {SUMMARY_CTES} FROM weather"

ACCIDENTS_BY_WEEKDAY_HOUR = f"{CLEAN_CTES} {SUMMARY_CTES} FROM weekday_hour"

DEPARTMENT_RANKING = f"{CLEAN_CTES} {SUMMARY_CTES} FROM department"

SUMMARY_PREVIEW = f"""{CLEAN_CTES_EMPTY_AS_NULL} {SUMMARY_CTES}
SELECT analysis,
    row_number() OVER (
        PARTITION BY analysis ORDER BY coalesce(pct_killed, n) DESC, atm, weekday, hour, dep
    )::INT AS position,
    atm, weekday, hour, dep, n, pct_killed
FROM summaries QUALIFY position <= 20
"""

CASUALTIES_BY_WEATHER = f"""{CLEAN_CTES}
SELECT atm, count(*) AS n_people, count(*) FILTER (grav = 2) AS n_killed, {PCT_KILLED} AS pct_killed
FROM clean_usagers JOIN clean_caract USING (num_acc) GROUP BY atm
"""

FATALITY_RATE_INTERVALS = f"""
SELECT atm, n_people, n_killed, 100 * p AS pct_killed,
    100 * (centre - margin) AS pct_low, 100 * (centre + margin) AS pct_high,
    CASE WHEN p > overall AND centre - margin > overall THEN 'higher'
        WHEN p < overall AND centre + margin < overall THEN 'lower' ELSE 'unclear' END AS verdict
FROM (
    SELECT *, n_people AS n, n_killed / n AS p, 1.96::DOUBLE AS z,
        (p + z * z / (2 * n)) / (1 + z * z / n) AS centre,
        z / (1 + z * z / n) * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) AS margin,
        sum(n_killed) OVER () / sum(n_people) OVER () AS overall
    FROM ({CASUALTIES_BY_WEATHER}))
"""

FATALITY_RATE_BY_SPEED_LIMIT = f"""{CLEAN_CTES}
SELECT vma, catu, count(*) AS n_people, count(*) FILTER (grav = 2) AS n_killed,
    100 * n_killed / n_people AS pct_killed
FROM clean_usagers
JOIN (SELECT num_acc, max(vma) AS vma FROM silver_lieux GROUP BY ALL) USING (num_acc)
GROUP BY vma, catu
"""

FATALITY_RATE_BY_FACTOR = CLEAN_CTES + " UNION ALL ".join(f"""
    SELECT '{factor}' AS factor, "{factor}" AS code, count(*) AS n_people,
        count(*) FILTER (grav = 2) AS n_killed, 100 * n_killed / n_people AS pct_killed
    FROM clean_usagers JOIN clean_caract USING (num_acc) GROUP BY "{factor}"
    """ for factor in ("lum", "agg", "col", "catu", "sexe", "secu1"))

CASUALTIES_BY_AGE_AND_CATEGORY = f"""{CLEAN_CTES}
SELECT CASE WHEN an >= an_nais THEN (an - an_nais) // 10 * 10 END AS age_band, catu,
    count(*) AS n_people, count(*) FILTER (grav = 2) AS n_killed
FROM silver_usagers JOIN clean_caract USING (num_acc) GROUP BY ALL
"""

DENORMALIZED_PEOPLE = f"""{CLEAN_CTES}
SELECT num_acc, id_usager, id_vehicule, catu, grav, sexe, an_nais,
    an, mois, jour, dep, atm, lum, catr, surf, vma, catv, choc
FROM silver_usagers
JOIN (
    FROM silver_caract
    QUALIFY row_number() OVER (PARTITION BY num_acc ORDER BY an, mois, jour, dep, atm, lum) = 1
) USING (num_acc)
LEFT JOIN (
    FROM silver_lieux QUALIFY row_number() OVER (PARTITION BY num_acc ORDER BY catr, surf, vma) = 1
) USING (num_acc)
LEFT JOIN (
    FROM silver_vehicules
    QUALIFY row_number() OVER (PARTITION BY num_acc, id_vehicule ORDER BY catv, choc) = 1
) USING (num_acc, id_vehicule)
"""

SEVERITY_CROSSTAB = f"""{CLEAN_CTES}
SELECT agg, catr, catv,
    count(*) FILTER (grav = 1) AS grav_1, count(*) FILTER (grav = 2) AS grav_2,
    count(*) FILTER (grav = 3) AS grav_3, count(*) FILTER (grav = 4) AS grav_4,
    count(*) - grav_1 - grav_2 - grav_3 - grav_4 AS grav_other, count(*) AS n_people
FROM clean_usagers
JOIN (SELECT num_acc, min(agg) AS agg FROM clean_caract GROUP BY ALL) USING (num_acc)
LEFT JOIN (SELECT num_acc, min(catr) AS catr FROM clean_lieux GROUP BY ALL) USING (num_acc)
LEFT JOIN (
    SELECT num_acc, id_vehicule, min(catv) AS catv FROM clean_vehicules GROUP BY ALL
) USING (num_acc, id_vehicule)
GROUP BY agg, catr, catv
"""

ACCIDENT_SUMMARY = f"""{CLEAN_CTES}
SELECT num_acc,
    (SELECT count(*) FROM silver_lieux t WHERE t.num_acc = a.num_acc) AS n_locations,
    (SELECT count(*) FROM silver_vehicules t WHERE t.num_acc = a.num_acc) AS n_vehicles,
    (SELECT count(*) FROM silver_usagers t WHERE t.num_acc = a.num_acc) AS n_people,
    (SELECT count(*) FROM silver_usagers t WHERE t.num_acc = a.num_acc AND grav = 2) AS n_killed,
    (SELECT max(vma) FROM silver_lieux t WHERE t.num_acc = a.num_acc) AS max_vma
FROM (SELECT DISTINCT num_acc FROM clean_caract) a
"""

VEHICLE_CATEGORY_PAIRS = """
WITH kinds AS (
    SELECT num_acc, catv, list(DISTINCT id_vehicule) AS ids
    FROM vehicules WHERE id_vehicule IS NOT NULL GROUP BY ALL)
SELECT a.catv AS catv_a, b.catv AS catv_b, count(*) AS n_accidents,
    count(*) FILTER (num_acc IN (SELECT num_acc FROM usagers WHERE grav = 2)) AS n_fatal_accidents
FROM kinds a JOIN kinds b USING (num_acc)
WHERE a.catv <= b.catv AND list_unique(a.ids || b.ids) > 1
GROUP BY a.catv, b.catv
"""

SEVERITY_REVISION_MATRIX = f"""{CLEAN_CTES}
SELECT p.grav AS grav_before, CASE WHEN update_id IS NULL THEN p.grav ELSE u.grav END AS grav_after,
    count(*) AS n_people, count(update_id) AS n_updated
FROM clean_usagers p LEFT JOIN latest_updates u USING (num_acc, id_usager) GROUP BY ALL
"""

_DAILY_CTES = f"""{CLEAN_CTES},
daily AS (
    SELECT dep, accident_date, count(*) AS n_accidents
    FROM timed WHERE accident_date IS NOT NULL GROUP BY ALL)
"""

RUNNING_TOTALS = f"""{_DAILY_CTES}
SELECT *,
    sum(n_accidents) OVER (PARTITION BY dep ORDER BY accident_date)::BIGINT AS running_total,
    sum(n_accidents) OVER (
        PARTITION BY dep, year(accident_date) ORDER BY accident_date)::BIGINT AS year_to_date
FROM daily
"""

MOVING_AVERAGE = f"""{_DAILY_CTES}
SELECT *,
    sum(n_accidents) OVER (
        PARTITION BY dep ORDER BY accident_date RANGE INTERVAL 6 DAYS PRECEDING) / 7 AS avg_7d
FROM daily
"""

MONTHLY_TREND = f"""{CLEAN_CTES},
months AS (
    SELECT date_trunc('month', accident_date)::DATE AS month, count(*) AS n_accidents,
        sum((SELECT count(*) FROM clean_usagers u WHERE u.num_acc = t.num_acc AND grav = 2))::BIGINT
            AS n_killed
    FROM timed t WHERE accident_date IS NOT NULL GROUP BY month)
SELECT m.*, m.n_accidents - a.n_accidents AS change_month,
    m.n_accidents - b.n_accidents AS change_year
FROM months m
LEFT JOIN months a ON a.month = m.month - INTERVAL 1 MONTH
LEFT JOIN months b ON b.month = m.month - INTERVAL 1 YEAR
"""

COMMUNE_RANKING = f"""{CLEAN_CTES}
SELECT dep, com, count(*) AS n_accidents,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY dep) AS pct_of_department,
    dense_rank() OVER (PARTITION BY dep ORDER BY count(*) DESC)::INT AS rank
FROM clean_caract WHERE dep IS NOT NULL AND com IS NOT NULL
GROUP BY dep, com QUALIFY rank <= 3
"""

_CHORD_DISTANCE = """list_distance(
    [cos({lat}) * cos({long}), cos({lat}) * sin({long}), sin({lat})],
    [cos(y0) * cos(x0), cos(y0) * sin(x0), sin(y0)])"""

LOCATION_OUTLIERS = f"""{CLEAN_CTES}
SELECT num_acc, dep, lat, long,
    2 * 6371 * asin({_CHORD_DISTANCE.format(lat="y", long="x")} / 2) AS distance_km,
    2 * 6371 * asin({_CHORD_DISTANCE.format(lat="x", long="y")} / 2) <= 150 AS is_swapped
FROM (
    SELECT *, radians(lat) AS y, radians(long) AS x,
        median(y) OVER (PARTITION BY dep) AS y0, median(x) OVER (PARTITION BY dep) AS x0
    FROM silver_caract WHERE dep IS NOT NULL AND lat IS NOT NULL AND long IS NOT NULL)
WHERE distance_km > 150
"""

GRID_CELLS = f"""{CLEAN_CTES}
SELECT floor(lat * 100)::INT AS cell_lat, floor(long * 100)::INT AS cell_long,
    count(DISTINCT num_acc) AS n_accidents,
    count(DISTINCT num_acc) FILTER (num_acc IN (SELECT num_acc FROM usagers WHERE grav = 2))
        AS n_fatal_accidents
FROM silver_caract WHERE lat IS NOT NULL AND long IS NOT NULL GROUP BY cell_lat, cell_long
"""

HOTSPOT_GRID = f"""
SELECT row_number() OVER (ORDER BY n_accidents DESC, cell_lat, cell_long)::INT AS position, *
FROM ({GRID_CELLS}) QUALIFY position <= 100
"""

HOTSPOT_CLUSTERS = f"""
WITH RECURSIVE
dense AS (
    SELECT cell_lat, cell_long, n_accidents, [cell_lat, cell_long] AS cell
    FROM ({GRID_CELLS}) WHERE n_accidents >= 2),
touching AS (
    SELECT a.cell, b.cell AS neighbour
    FROM dense a, range(-1, 2) y(dy), range(-1, 2) x(dx), dense b
    WHERE b.cell_lat = a.cell_lat + dy AND b.cell_long = a.cell_long + dx),
reached(cell, origin) AS (
    SELECT cell, cell FROM touching GROUP BY cell HAVING cell = min(neighbour)
    UNION
    SELECT neighbour, origin FROM reached JOIN touching USING (cell) WHERE origin < neighbour)
SELECT cell_lat, cell_long, n_accidents, origin[1] AS cluster_lat, origin[2] AS cluster_long,
    count(*) OVER (PARTITION BY origin) AS cluster_cells,
    sum(n_accidents) OVER (PARTITION BY origin)::BIGINT AS cluster_accidents
FROM dense JOIN (SELECT cell, min(origin) AS origin FROM reached GROUP BY cell) USING (cell)
"""

SELECTED_DEPARTMENTS = f"""{CLEAN_CTES}
SELECT num_acc, dep, com, an, mois, jour, hrmn, atm
FROM clean_caract WHERE dep IN ('01', '2A', '75')
"""

MONTH_PARTITION_SUMMARY = f"""{CLEAN_CTES}
SELECT an, mois, CASE WHEN an = 2024 THEN 'current' ELSE 'history' END AS load_name,
    count(*) AS n_rows, count(DISTINCT num_acc) AS n_accidents
FROM clean_caract GROUP BY an, mois
"""

NORMALIZED_DEPARTMENTS = f"""{CLEAN_CTES_EMPTY_AS_NULL}
SELECT modern AS dep, count(*) AS n_rows, count(*) FILTER (modern <> original) AS n_changed
FROM (
    SELECT dep AS original,
        CASE WHEN dep SIMILAR TO '[1-9]' THEN '0' || dep
            WHEN dep = '201' THEN '2A' WHEN dep = '202' THEN '2B' ELSE dep END AS modern
    FROM clean_caract)
GROUP BY modern
"""

CORRECTED_PEOPLE = f"""{CLEAN_CTES}
SELECT *, 'kept' AS status FROM silver_usagers ANTI JOIN latest_updates USING (num_acc, id_usager)
UNION ALL
SELECT * EXCLUDE (update_id, issued_at), 'updated'
FROM latest_updates SEMI JOIN silver_usagers USING (num_acc, id_usager)
UNION ALL
SELECT * EXCLUDE (update_id, issued_at), 'inserted'
FROM latest_updates ANTI JOIN silver_usagers USING (num_acc, id_usager)
"""

DEPARTMENT_YEAR_COUNTS = f"""{CLEAN_CTES}
SELECT dep, an, count(*) AS n_accidents FROM clean_caract GROUP BY ALL
"""

STORED_ACCIDENTS = (
    f"{CLEAN_CTES} SELECT * REPLACE (nullif(dep, '') AS dep) FROM silver_caract"
)

LATEST_CORRECTIONS = f"{CLEAN_CTES} FROM latest_updates"

PEOPLE_TO_SCORE = f"""{CLEAN_CTES}
SELECT num_acc, id_usager, grav IS NOT DISTINCT FROM 2 AS killed
FROM clean_usagers WHERE num_acc IN (SELECT num_acc FROM caract WHERE an >= 2024)
"""

DISTINCT_PEOPLE = "SELECT DISTINCT * FROM usagers"

ALL_VEHICLES = "SELECT * FROM vehicules"

VEHICLES_WITH_NON_NULL_KEY = "SELECT * FROM vehicules WHERE num_acc IS NOT NULL"

PARSED_COORDINATES = f"""{CLEAN_CTES}
SELECT num_acc, lat AS lat_recorded, long AS long_recorded, lat_number AS lat, long_number AS long
FROM coordinates
"""

BOUNDED_COORDINATES = f"""
SELECT * REPLACE (
    CASE WHEN lat BETWEEN -22 AND 51.1 THEN lat END AS lat,
    CASE WHEN long BETWEEN -178 AND 168 THEN long END AS long)
FROM ({PARSED_COORDINATES})
"""

BOUNDED_BIRTH_YEARS = f"""{CLEAN_CTES}
SELECT num_acc, an_nais AS an_nais_recorded,
    CASE WHEN an_nais BETWEEN 1900 AND 2024 THEN an_nais END AS an_nais
FROM clean_usagers
"""

BOUNDED_SPEED_LIMITS = f"""{CLEAN_CTES}
SELECT num_acc, vma AS vma_recorded, CASE WHEN vma BETWEEN 0 AND 300 THEN vma END AS vma
FROM clean_lieux
"""

ACCIDENT_HOURS = f"{CLEAN_CTES} SELECT num_acc, hrmn, hour FROM timed"

ACCIDENT_DATES = (
    f"{CLEAN_CTES} SELECT num_acc, an, mois, jour, accident_date FROM timed"
)

ACCIDENT_WEEKDAYS = f"{CLEAN_CTES} SELECT num_acc, accident_date, weekday FROM timed"

ACCIDENT_PLACES_AND_TIMES = (
    f"{CLEAN_CTES} SELECT num_acc, dep, com, accident_date, hour FROM timed"
)

ACCIDENTS_NEWEST_FIRST = f"""{ACCIDENT_PLACES_AND_TIMES}
ORDER BY accident_date DESC, hour DESC, num_acc, dep NULLS FIRST, com NULLS FIRST
"""

DEATH_FLAGS = f"""{CLEAN_CTES}
SELECT num_acc, id_usager, grav, CASE WHEN grav = 2 THEN 1 ELSE 0 END AS killed FROM clean_usagers
"""

PEOPLE_WITH_WEATHER = f"""{CLEAN_CTES}
SELECT num_acc, id_usager, grav, atm, n_rows
FROM clean_usagers
JOIN (SELECT num_acc, atm, count(*) AS n_rows FROM clean_caract GROUP BY ALL) USING (num_acc)
"""

ACCIDENTS_BY_DEPARTMENT_AND_LIGHT = f"""{CLEAN_CTES}
SELECT dep, lum, count(*) AS n_accidents FROM clean_caract GROUP BY ALL
"""

DEPARTMENT_SHARES = f"""{CLEAN_CTES}
SELECT dep, n_accidents, ((20000 * n_accidents + total) // (2 * total)) / 100 AS pct_of_accidents
FROM (
    SELECT dep, count(*) AS n_accidents, sum(count(*)) OVER () AS total
    FROM clean_caract GROUP BY dep)
"""

FATALITY_RATE_BY_PERSON_CATEGORY = f"""{CLEAN_CTES}
SELECT catu, count(*) AS n_people, {PCT_KILLED} AS pct_killed FROM clean_usagers GROUP BY catu
"""

VEHICLE_CATEGORY_RANKING = f"""{CLEAN_CTES}
SELECT catv, count(*) AS n_vehicles, dense_rank() OVER (ORDER BY count(*) DESC)::INT AS rank
FROM clean_vehicules GROUP BY catv
"""

LARGEST_ACCIDENTS = f"""{CLEAN_CTES}
SELECT row_number() OVER (ORDER BY count(*) DESC, num_acc)::INT AS position, num_acc,
    count(*) AS n_people, count(*) FILTER (grav = 2) AS n_killed
FROM clean_usagers GROUP BY num_acc QUALIFY position <= 20
"""
