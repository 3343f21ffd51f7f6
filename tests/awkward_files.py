"""A small archive of raw accident files for edge-case tests. The corrupted lines are synthetic."""

from macadam.accidents.tables import CARACT, LIEUX, USAGERS, VEHICULES

BOM = b"\xef\xbb\xbf"


def unquoted_line(*fields: object) -> bytes:
    return ";".join(map(str, fields)).encode()


def quoted_line(*fields: object) -> bytes:
    return unquoted_line(*(f'"{field}"' for field in fields))


def person_row(num_acc: object, id_usager: str = "p", grav: object = 1) -> list:
    return [
        num_acc,
        id_usager,
        "v",
        "A01",
        1,
        1,
        grav,
        1,
        1990,
        0,
        1,
        "",
        "",
        0,
        " -1",
        "",
    ]


def accident_row(num_acc: int, an: int, atm: int, adr: str = "rue") -> list:
    return [
        num_acc,
        5,
        1,
        an,
        "07:05",
        1,
        "01",
        "01001",
        2,
        1,
        atm,
        3,
        adr,
        "48,85",
        "2,35",
    ]


FILES = {
    "usagers-2019-0001.csv": [
        BOM + quoted_line(*(name.upper() for name in USAGERS.columns)),
        quoted_line(*person_row(1, "Zoé", grav=2)),
        quoted_line(*person_row(1, "Zoé", grav=2)).decode().encode("latin-1"),
        b"",
        unquoted_line(*person_row(2, '"a;b"', grav=" -1")),
        quoted_line(*(name.upper() for name in USAGERS.columns)),
        quoted_line(*(name.upper() for name in USAGERS.columns)),
    ],
    "usagers-2019-0002.csv": [
        unquoted_line(*USAGERS.columns),
        unquoted_line(*person_row("+3", grav="2.0")),
        unquoted_line(*person_row(2**63, grav=2**31)),
        unquoted_line(*person_row(3, "long"), "extra"),
        unquoted_line(4, "short"),
        b"  ",
    ],
    "usagers-2020-0001.csv": [
        unquoted_line("grav", "num_acc", "grav"),
        unquoted_line(2, 4, 1),
        unquoted_line(1, 3, 2),
    ],
    "usagers-2020-0002.csv": [unquoted_line(*USAGERS.columns)],
    "caract-2019-0001.csv": [
        quoted_line(*CARACT.columns),
        quoted_line(*accident_row(1, 2019, 1, "Allée ; angle")),
        quoted_line(*accident_row(2, 2019, 2, " padded ")),
    ],
    "caract-2020-0001.csv": [
        unquoted_line("atm", "gps", "Num_Acc", "an", "adr"),
        unquoted_line(5, "M", 3, 2020, "Félix").decode().encode("latin-1"),
        unquoted_line(5, "M", 4, 2020),
    ],
    "caract-2021-0001.csv": [
        b"",
        unquoted_line(*CARACT.columns),
        unquoted_line(*accident_row(9, 2021, 1)),
    ],
    "caract-2021-0002.csv": [unquoted_line(*accident_row(8, 2021, 1))] * 2,
    "lieux-2019-0001.csv": [
        unquoted_line(*LIEUX.columns, "env1"),
        unquoted_line(*range(19)),
    ],
    "vehicules-2019-0001.csv": [
        unquoted_line("id_vehicule", "num_acc", *VEHICULES.columns[2:-1])
    ],
    "notes 100%.txt": [b"\xc0\xaf", b"\xed\xa0\x80", "�".encode(), b"plain\r"],
}
