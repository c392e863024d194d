"""Generators for small feeds rich in edge cases: ties, nulls, duplicates, extreme values and malformed text.

All content is synthetic, including the corrupted lines and the phone numbers.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from starmart.plans.star import COUNT_COLUMNS, ETHNICITY_COLUMNS
from tests.support import make_birth, city, make_file_lines, make_earnings

_TOWNS = [
    "Alder",
    "Birch",
    "Cedar",
    "Dale",
    "Elm",
    "Fir",
    "St. Gale",
    "Holt",
    "Ivy",
    "Élan",
]
_EDGE_CASE_NAMES = [
    "ALDER",
    "alder",
    " Alder",
    "Aldr",
    "Alder ",
    "Allder",
    "Elan",
    "Elm😀",
    "x",
    " ",
    "",
]
_COUNTRIES = ["Homeland"] * 8 + ["HOMELAND", "Abroad", "Abroad", None]
_INVALID_QUARTERS = [
    "",
    "2020",
    "2020Q5",
    "2020q1",
    "2020Q1 ",
    "２０２０Q1",
    "1990Q4",
    "2023Q2",
    "0007Q1",
]
_SEXES = ["Male", "female", "FEMALE", "Not known", "not applicable", "Male ", "F", ""]
_EDGE_CASE_NUMBERS = [
    "",
    " ",
    "+7",
    " 07\t",
    "-3",
    "0",
    "1.0",
    "1e2",
    "２０",
    "x",
    "2147483647",
    "2147483648",
]
_EDGE_CASE_AMOUNTS = [
    "",
    "..",
    "1,5",
    "$5",
    " 7.005 ",
    "-0.005",
    "5.",
    ".5",
    "1e2",
    "9999999999999999.995",
]
_PHONES = [f"0{n}-555 000{n}" for n in range(9)] + [
    "015550001",
    "555 00",
    "-",
    "(01)5550001",
    "",
]
_NOTES = ["", " ", 'a "b", c\\', "two\nlines", "é" * 255, "😀" * 256, None]


def generate_edge_case_feeds(seed: int) -> dict[str, list[dict]]:
    """Generate random records for every feed, keyed by feed name."""
    chance = random.Random(seed)
    # Population counts under the retired id 201 resolve to city 203 through two chained rekeys.
    chained_rekeys = [{"op": "rekey", "old_id": n, "new_id": n + 1} for n in (201, 202)]
    return {
        "cities_population": [*_random_cities(chance), city("Renumbered", id=203)],
        "births": _assign_sequence_numbers(chance, "row_id", _random_births(chance)),
        "earnings": _assign_sequence_numbers(
            chance, "row_id", _random_earnings(chance)
        ),
        "kindergartens": _assign_sequence_numbers(
            chance, "row_id", [_listing(chance) for _ in range(250)]
        ),
        "kindergarten_changes": _assign_sequence_numbers(
            chance, "change_id", [_random_change(chance) for _ in range(150)]
        ),
        "city_changes": [_random_city_change(chance) for _ in range(60)]
        + chained_rekeys,
        "population_history": [_random_population_count(chance) for _ in range(120)],
        "birth_lines": make_file_lines(
            *(_random_birth_file(chance) for _ in range(24))
        ),
        "city_lines": _random_semicolon_files(chance, _random_city_fields, 30),
        "earnings_lines": _random_semicolon_files(chance, _random_earnings_fields, 120),
        "kindergarten_archive": _assign_sequence_numbers(
            chance, "change_id", [_random_archived_change(chance) for _ in range(300)]
        ),
    }


def _maybe_edge_case(chance, default, edge_cases: list, rate: float = 0.15):
    return chance.choice(edge_cases) if chance.random() < rate else default


def _random_name(chance) -> str:
    return _maybe_edge_case(
        chance, chance.choice(_TOWNS + ["Alder"] * 4), _EDGE_CASE_NAMES, 0.2
    )


def _random_quarter(chance) -> str:
    return _maybe_edge_case(
        chance,
        f"{chance.randint(2015, 2020)}Q{chance.randint(1, 4)}",
        _INVALID_QUARTERS,
    )


def _random_number(chance, rate: float = 0.15) -> str:
    return _maybe_edge_case(
        chance, str(chance.randrange(5, 60, 5)), _EDGE_CASE_NUMBERS, rate
    )


def _random_timestamp(chance, year: int) -> datetime:
    """Return a timestamp at or near a quarter boundary or a daylight saving time gap."""
    quarter_starts = [datetime(year, month, 1) for month in (1, 4, 7, 10)]
    base_time = chance.choice(
        [*quarter_starts, datetime(year + 1, 1, 1), datetime(2021, 3, 14, 2, 30)]
    )
    return base_time + timedelta(
        microseconds=chance.choice([0, 0, -1, 1, 10**6, 4 * 10**9])
    )


def _assign_sequence_numbers(chance, key: str, records: list[dict]) -> list[dict]:
    """Assign sequence numbers with wide gaps, duplicate some records and shuffle the result."""
    sequence_numbers = chance.sample(
        [n + (n // 40) * 70_000 for n in range(-9, 9000)], len(records)
    )
    records = [
        {**record, key: number} for record, number in zip(records, sequence_numbers)
    ]
    records += chance.choices(records, k=len(records) // 10) + [records[0]] * 20
    return chance.sample(records, len(records))


def _random_cities(chance) -> list[dict]:
    def random_coordinate(centre: float, limit: int) -> Decimal | None:
        degrees = centre + chance.gauss(0, 1) * chance.choice([0, 0.02, 0.25])
        if abs(degrees) > limit:
            degrees = degrees - 360 if limit == 180 else 2 * limit - degrees
        return _maybe_edge_case(
            chance, round(Decimal(degrees), 4), [None, Decimal(limit + 1)], 0.04
        )

    def make_record(name: str | None, country: str | None) -> dict:
        lat, lon = chance.choice([(-40, 180), (-40, 180), (90, 0), (0, 0)])
        return {
            "city": _maybe_edge_case(chance, name, ["Twin", None], 0.3),
            "city_ascii": name,
            "latitude": random_coordinate(lat, 90),
            "longitude": random_coordinate(lon, 180),
            "country": country,
            "iso2": "XH",
            "admin_name": chance.choice(["North", "North", "South", None]),
            "population": _maybe_edge_case(
                chance, chance.randrange(1000, 5000, 1000), [None, 0, -5, 10**12]
            ),
        }

    base_records = [make_record(name, "Homeland") for name in _TOWNS]
    names = [*_TOWNS[:4], "ALDER", "Alter", "Aldeer", "y", "", None]
    names += [f"Town {n}" for n in range(40)]
    extra_records = [make_record(name, chance.choice(_COUNTRIES)) for name in names]
    return chance.sample(
        base_records + extra_records, len(base_records + extra_records)
    )


def _random_births(chance) -> list[dict]:
    def make_record(
        name: str | None, time_id: str, base_count: int, country: str | None
    ) -> dict:
        count = _maybe_edge_case(
            chance, base_count + chance.randint(0, 1), [None, 0, -4, 2**31 - 1], 0.05
        )
        return make_birth(
            name, time_id, count, country=country, published_at=random_published_at()
        )

    def random_published_at() -> datetime:
        return _random_timestamp(chance, chance.choice([2019, 2020, 2021]))

    base_records = []
    for name in _TOWNS:
        for year in chance.sample(range(2010, 2015), 3) + list(range(2015, 2021)):
            base_count = chance.choice([0, 8, 31, 32, 32, 64])
            base_records += [
                make_record(name, f"{year}Q{q}", base_count, "Homeland")
                for q in (1, 2, 3, 4)
            ]
    noisy_records = [
        make_record(
            _maybe_edge_case(chance, _random_name(chance), [None]),
            _random_quarter(chance),
            8,
            chance.choice(_COUNTRIES),
        )
        for _ in range(150)
    ]
    return (
        base_records + noisy_records + [make_record("Alder", "2020Q1\n", 8, "Homeland")]
    )


def _random_earnings(chance) -> list[dict]:
    def make_record(name: str | None, time_id: str, sex: str | None) -> dict:
        ordinary = _maybe_edge_case(
            chance, chance.choice([31, 32, 800.01]), [None, 0, -31, 10**9], 0.1
        )
        return make_earnings(
            name,
            time_id,
            sex,
            ordinary,
            _maybe_edge_case(chance, 0, [None, 0.01, 12.5], 0.3),
        )

    quarters = [f"{year}Q{q}" for year in range(2015, 2021) for q in (1, 2, 3, 4)]
    base_records = [
        make_record(name, time_id, sex)
        for name in _TOWNS
        for time_id in chance.sample(quarters, 18)
        for sex in ("Male", "Female")
    ]
    noisy_records = [
        make_record(
            _maybe_edge_case(chance, _random_name(chance), [None]),
            _random_quarter(chance),
            chance.choice([*_SEXES, None]),
        )
        for _ in range(200)
    ]
    return base_records + noisy_records


def _random_service(chance) -> dict:
    edge_case_ids = [
        " 07",
        "+7",
        "7",
        "-1",
        "",
        None,
        "7.0",
        str(2**63 - 1),
        str(2**63),
    ]
    names = [_random_name(chance), _random_name(chance), f"Town {chance.randrange(20)}"]
    return {
        "ece_id": _maybe_edge_case(
            chance, str(chance.randrange(120)), edge_case_ids, 0.3
        ),
        "add1_city": _maybe_edge_case(
            chance, chance.choice(names), ["Alder", None], 0.2
        ),
        "all_children": _maybe_edge_case(
            chance, _random_number(chance), ["20", "20", None], 0.4
        ),
    }


def _listing(chance) -> dict:
    def random_phone() -> str | None:
        return _maybe_edge_case(
            chance, f"0{chance.randrange(60):07d}", [*_PHONES, None], 0.4
        )

    return {
        **{
            name: _random_number(chance, 0.4)
            for name in (*COUNT_COLUMNS, *ETHNICITY_COLUMNS, "total")
        },
        **_random_service(chance),
        "org_name": chance.choice(
            ["Little Oaks", "little  oaks.", "Líttle Oaks", "?!", "", None]
        ),
        "org_type": chance.choice(["Day nursery", "Kindergarten", "", None]),
        "add1_line1": chance.choice(["1 High St", "1, HIGH ST.", "１ High St", None]),
        "management_telephone": random_phone(),
        "management_fax": _maybe_edge_case(chance, None, [random_phone()], 0.5),
        "notes": chance.choice(_NOTES),
        "listed_at": _random_timestamp(chance, chance.choice([2020, 2020, 2021])),
    }


def _random_change(chance) -> dict:
    changed_at = _random_timestamp(chance, _maybe_edge_case(chance, 2021, [1969, 2020]))
    delay_seconds = chance.choice([0, -0.5, 60, 86_400, 86_400.9, 86_401, 4e6])
    return {
        **_random_service(chance),
        "op": _maybe_edge_case(
            chance, chance.choice(["open", "update", "close"]), ["CLOSE", "", None]
        ),
        "changed_at": changed_at,
        "received_at": changed_at + timedelta(seconds=delay_seconds),
    }


def _random_archived_change(chance) -> dict:
    changed_at = datetime(2009, 1, 1) + timedelta(
        days=365 * chance.randrange(12) + chance.randint(-1, 1)
    )
    return {**_random_change(chance), "changed_at": changed_at}


def _random_city_change(chance) -> dict:
    old_id = chance.choice([chance.randint(1, 60), chance.randint(58, 75)])
    new_id = chance.choice(
        [old_id + 1, old_id + 1, old_id - 1, old_id, old_id + 100, 999]
    )
    return {
        "op": _maybe_edge_case(
            chance, chance.choice(["rekey", "rekey", "delete"]), ["REKEY", None], 0.1
        ),
        "old_id": _maybe_edge_case(chance, old_id, [None], 0.05),
        "new_id": _maybe_edge_case(chance, new_id, [None], 0.05),
    }


def _random_population_count(chance) -> dict:
    return {
        "city_id": _maybe_edge_case(
            chance, chance.randint(1, 66), [None, 201, chance.randint(101, 160)]
        ),
        "time_id": _maybe_edge_case(
            chance, _random_quarter(chance), ["2020Q4", "2016Q4"], 0.4
        ),
        "population": chance.choice([None, 0, -1, 800, 1600, 1600]),
    }


def _random_birth_file(chance) -> list[str | None]:
    error_rate = chance.choice([0, 0.03, 0.2])
    split_city = _random_name(chance)
    names = [_random_name(chance) for _ in range(chance.randint(0, 3))]
    names += chance.sample(
        [f"{split_city} (to 2010)", f"{split_city} (from 2011)"] * 2,
        chance.randint(0, 3),
    )

    def random_line() -> str:
        counts = [
            _maybe_edge_case(chance, _random_number(chance, error_rate), [""], 0.3)
            for _ in names
        ]
        line = ",".join([_random_quarter(chance), *counts])
        return _maybe_edge_case(
            chance, line, ["", "End of table", line + ","], error_rate
        )

    header = ",".join([chance.choice(["Time_id", "﻿TIME_ID", "alder"]), *names])
    header = _maybe_edge_case(chance, header, [None, "", header + ",time_id"], 0.2)
    return [header, *(random_line() for _ in range(chance.choice([0, 5, 20])))]


def _random_city_fields(chance) -> list[str]:
    def random_text(default: str) -> str:
        return _maybe_edge_case(
            chance, default, ["", "a;b", 'the "Old" one', "n" * 246, "é" * 256], 0.04
        )

    name = _random_name(chance)
    return [
        random_text(name),
        random_text(name),
        _maybe_edge_case(
            chance, "-40.00005", [*_EDGE_CASE_AMOUNTS, "99999999999999.99995"], 0.08
        ),
        _maybe_edge_case(chance, "180", _EDGE_CASE_AMOUNTS, 0.08),
        random_text(chance.choice(_COUNTRIES) or ""),
        random_text("XH"),
        random_text(""),
        random_text("North"),
        random_text(""),
        _random_number(chance, 0.1),
        _maybe_edge_case(chance, str(chance.randint(30, 70)), _EDGE_CASE_NUMBERS, 0.1),
    ]


def _random_earnings_fields(chance) -> list[str]:
    sex = _maybe_edge_case(chance, "Male", _SEXES, 0.5)
    amounts = [
        _maybe_edge_case(chance, default, _EDGE_CASE_AMOUNTS)
        for default in (chance.choice(["31", "32"]), "0.00")
    ]
    return [_random_quarter(chance), _random_name(chance), sex, *amounts]


def _random_semicolon_files(chance, make_fields, num_lines: int) -> list[dict]:
    def maybe_quote(field: str) -> str:
        return '"' + field.replace('"', '""') + '"' if chance.random() < 0.3 else field

    def random_line() -> str:
        line = ";".join(map(maybe_quote, make_fields(chance)))
        return _maybe_edge_case(
            chance, line, ["", line + ";", line + '"', '"' + line, " " + line], 0.1
        )

    return make_file_lines(
        *([random_line() for _ in range(num_lines)] for _ in range(3))
    )
