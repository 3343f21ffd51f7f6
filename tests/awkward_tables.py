"""Small synthetic tables of edge-case rows.

Each value is sampled from a short list of nulls, sentinels, boundary values and malformed
text, so that duplicates, ties, conflicting keys and unmatched rows all occur.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from macadam.accidents.tables import SPECS, USAGERS_UPDATES
from macadam.films.tables import MOVIES, RATINGS
from macadam.realestate.tables import MUTATIONS
from macadam.spec import TableSpec
from macadam.taxi.tables import TRIPS, ZONES
from tests.support import write_table

ALL_SPECS = (*SPECS, USAGERS_UPDATES, TRIPS, ZONES, MUTATIONS, RATINGS, MOVIES)

NAN, INF = float("nan"), float("inf")
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    " a ",
    "N/A",
    'x;"y",z',
    "back\\",
    '\\"',
    "é",
    "é",
    "語",
]
LINE_BREAKS = ["two\nlines", "two\r\nlines", "one\r"]
CODES = [None, -1, 0, 1, 1, 2, 2, 3, 4]
IDENTIFIERS = [None, "", "1", "1 ", "2", "1 000", "1 000"]
AMOUNTS = [
    None,
    NAN,
    INF,
    -1.0,
    0.0,
    1.005,
    *(quarter / 4 for quarter in range(1, 40)),
    900.0,
]
ZONE_IDS = [None, 1, 1, 1, 2, 3, 4, 5, 99]

# 02:30 on 10 March 2024 falls in the DST gap of the test session's time zone.
TIMESTAMPS = [
    datetime(2011, 1, 1),
    datetime(2023, 12, 31, 23, 59, 59, 999_999),
    datetime(2024, 1, 1),
    datetime(2024, 3, 10, 1, 45),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 5, 31, 23, 59, 59, 123_456),
    datetime(2024, 6, 1),
    datetime(2024, 11, 3, 1, 30),
]

CHOICES_BY_COLUMN = {
    "num_acc": [None, -5, 2**62, *[7] * 30, *range(60)],
    "an": [None, 24, 1500, 10_000, -(2**31), 2022, 2023, 2023, 2024, 2024, 2024],
    "mois": [None, 0, 13, 1, 1, 2, 2, 3, 12, 12],
    "jour": [None, 0, 1, 2, 7, 8, 28, 29, 30, 31],
    "hrmn": [
        None,
        "",
        "00:00",
        "7:05",
        " 7:05 ",
        "23:59:59",
        "24:00",
        "1730",
        "18h20",
        "5",
        ":30",
    ],
    "dep": [
        None,
        "",
        "01",
        "1",
        "9",
        "2A",
        "2a",
        "201",
        "202",
        "75",
        "75",
        "75 ",
        "a/b=%",
    ],
    "com": [None, "", "001", "002", "003", "004", "005"],
    "adr": TEXTS + LINE_BREAKS,
    "lat": [None, "", "NaN", "1e999", "4,7,12", "-22", "-22,43", "51,1", "51,11", "0"]
    + ["-0,001", " 48,85", "48.86", "48,875"] * 3,
    "long": [None, "x", "-178", "-178,09", "168", "168,01", "-0,004", "0"]
    + ["2,35", "2,36 ", "2,385"] * 3,
    "vma": [None, -1, 0, 50, 80, 300, 301, 900, 901],
    "an_nais": [None, 0, 1899, 1900, 1950, 1994, 2004, 2014, 2024, 2025],
    "id_usager": IDENTIFIERS,
    "id_vehicule": IDENTIFIERS,
    "issued_at": TIMESTAMPS[:4],
    "pickup_at": [None, *TIMESTAMPS, *TIMESTAMPS],
    "pulocationid": ZONE_IDS,
    "dolocationid": ZONE_IDS,
    "trip_distance": [
        None,
        NAN,
        INF,
        -1.0,
        0.0,
        *[0.13, 1.99, 2.0, 3.7, 9.99, 10.0] * 4,
    ],
    "file_month": ["2024-01", "2024-02", "202403"],
    "id_mutation": ["2024-1", "2024-2", "#3"],
    "date_mutation": [
        None,
        date(2023, 12, 31),
        *(date(2024, month, 9) for month in (1, 2, 4)),
    ],
    "valeur_fonciere": [
        None,
        NAN,
        INF,
        -5.0,
        1.0,
        1.5,
        1e12,
        *map(float, range(1000, 1020)),
    ],
    "code_departement": [None, "01", "1", "75", "75"],
    "type_local": [None, "Maison", "maison", "Local, commerce"],
    "surface_reelle_bati": [None, -3, 0, 1, 16, 32, 64, 128],
    "rating": [
        None,
        NAN,
        0.0,
        -1.0,
        0.75,
        45.0,
        *[halves / 2 for halves in range(1, 11)] * 2,
    ],
    "rated_at": [*TIMESTAMPS, datetime(2023, 1, 15), datetime(2023, 2, 15)],
    "title": TEXTS[1:] + LINE_BREAKS,
    "genres": [
        None,
        "",
        "|",
        "Drama",
        "Drama",
        "drama",
        "Drama|Drama",
        " Drama | War",
        "War||Spy",
    ],
}
CHOICES_BY_TYPE = {"string": TEXTS, "int": CODES, "double": AMOUNTS}
DURATIONS = [
    timedelta(minutes=minutes) for minutes in (-5, 0, 1e-6, 7.5, 30, 45, 90, 1440)
]


def write_edge_case_tables(tables_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)

    def random_row(spec: TableSpec, **overrides: object) -> dict:
        values = {}
        for field in spec.schema:
            type_choices = CHOICES_BY_TYPE.get(field.dataType.simpleString(), [None])
            values[field.name] = rng.choice(
                CHOICES_BY_COLUMN.get(field.name, type_choices)
            )
        return values | overrides

    def write_with_duplicates(spec: TableSpec, rows: list[dict]) -> None:
        write_table(tables_dir, spec, rows + rng.choices(rows, k=len(rows) // 5))

    for spec, n_rows in zip(SPECS, (300, 120, 200, 400)):
        rows = [random_row(spec) for _ in range(n_rows)]
        duplicates_after_cleaning = [
            {
                **rows[0],
                "num_acc": 7,
                "vma": out_of_range,
                "an_nais": out_of_range,
                "lat": str(out_of_range),
            }
            for out_of_range in (900, 901)
        ]
        write_with_duplicates(
            spec, [*rows, *duplicates_after_cleaning, {}, {"num_acc": len(spec.name)}]
        )
    write_with_duplicates(
        USAGERS_UPDATES, [random_row(USAGERS_UPDATES, update_id=n) for n in range(200)]
    )

    trips = [random_row(TRIPS) for _ in range(900)]
    for trip in trips[20:]:
        trip["dropoff_at"] = (trip["pickup_at"] or TIMESTAMPS[0]) + rng.choice(
            DURATIONS
        )
    write_with_duplicates(TRIPS, trips)
    boroughs = ["North", "North", None, None, "South", "South"]
    zones = [
        random_row(ZONES, locationid=n, borough=name)
        for n, name in enumerate(boroughs, 1)
    ]
    write_table(tables_dir, ZONES, zones)

    write_with_duplicates(MUTATIONS, [random_row(MUTATIONS) for _ in range(700)])

    users = [-3, 2**40, *range(23)]
    films = [2**41, *range(39)]
    pairs = [(user, film) for user in users for film in films if rng.random() < 0.6]
    write_with_duplicates(
        RATINGS,
        [random_row(RATINGS, userid=user, movieid=film) for user, film in pairs],
    )
    write_table(
        tables_dir,
        MOVIES,
        [random_row(MOVIES, movieid=film) for film in [*films[:-3], 500]],
    )


def write_empty_tables(tables_dir: Path) -> None:
    for spec in ALL_SPECS:
        write_table(tables_dir, spec, [])
