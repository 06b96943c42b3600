"""Generate a small dataset covering each kind of data quality issue. Corrupt values are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from kerbline.sources.schemas import STAGED_COLUMNS
from tests.builders import RawFiles, make_crash_csv, make_crash_number

EDGE_CASE_NUMBERS = (
    None,
    "",
    " 1",
    "1 ",
    "1\n",
    "+1",
    "-1",
    "1.0",
    "١",
    "x",
    "0000000001",
)
EDGE_CASE_COORDINATES = (
    None,
    "",
    "0",
    "-0.00",
    "n/a",
    "-37,5",
    "-37.",
    "-3.75e1",
    "36.4",
    "9" * 11,
)
AREAS = (
    "KELVARRA",
    "KELVARRA",
    "DUNMARROW",
    "TELLA-MIR",
    "(PEAK)",
    "Unknown",
    "STRASSE",
    "",
    None,
)
NODES = (
    "40002",
    "40002",
    "040002",
    "7",
    "8",
    "9",
    "10",
    "11",
    "12",
    "9" * 18,
    "0",
    "-1",
)
LATITUDES = (
    "-37.5",
    "-37.5001",
    "-37.50011",
    "-37.504",
    "-39.3",
    "-39.30000000000000000001",
)
LONGITUDES = (
    "145.0",
    "145",
    "145.004",
    "145.0001",
    "150.100",
    "150.10000000000000000001",
)
WEATHER_CONDITIONS = (
    "Clear",
    "Raining",
    "Fog",
    "Dust",
    "Fog + Raining",
    "Not known",
    "Hail",
    "",
    "～",
    "😀",
)

# For each randomised column: (typical values, occasionally sampled edge cases).
COLUMN_VALUE_CHOICES = {
    "accident": {
        "accident_time": (
            (
                "00:00:00",
                "00:00",
                "05:59:59",
                "08:15",
                "14:30:00",
                "18:00:01",
                "23:59:59",
            ),
            (None, "24:00:00", "8:15", "08:60", "08:15:00\n"),
        ),
        "node_id": (NODES, (None, "", "-", "7.0", "9" * 19, "７")),
        "severity": (("1", "01", "2", "2", "3", "3", "4", "7"), EDGE_CASE_NUMBERS),
        "light_condition": (("1", "2", "3", "6", "9"), EDGE_CASE_NUMBERS),
        "road_geometry": (("1", "4", "5", "9"), EDGE_CASE_NUMBERS),
        "accident_type": (("1", "2"), EDGE_CASE_NUMBERS),
        "accident_type_desc": (("Collision",), (None, "collision")),
        "no_of_vehicles": (("0", "1", "2", "002"), EDGE_CASE_NUMBERS),
        "speed_zone": (
            ("040", "060", "075", "100", "110", "777", "999"),
            (None, "60", "", "000"),
        ),
        "day_of_week": (("1", "2", "7"), (None, "02")),
        "day_week_desc": (("Monday", "Sunday"), (None,)),
    },
    "accident_event": {"event_seq_no": (("1", "2", "3"), (None,))},
    "accident_location": {
        "road_name": (("QUILL", "QUILL", "Quillon", " QUILL", "QUÍLL", None), ("",)),
        "road_type": (("ROAD", "ROAD", None), ("",)),
        "road_name_int": (("HIGH", None), ("",)),
        "road_type_int": (("STREET", None), ("",)),
        "road_route_1": (("2000", "-1"), EDGE_CASE_NUMBERS),
        "distance_location": (("0", "25", "-1"), EDGE_CASE_NUMBERS),
        "direction_location": (("N", "SW"), (None,)),
    },
    "accident_node": {
        "node_type": (("I", "N", "O"), (None, "i", "X")),
        "lga_name": (AREAS, (None,)),
        "deg_urban_name": (("TOWN", "TOWN", "RURAL"), (None, "")),
        "latitude": ((*LATITUDES, None), EDGE_CASE_COORDINATES),
        "longitude": (LONGITUDES, EDGE_CASE_COORDINATES),
        "amg_x": (("2500000.125", "-3"), EDGE_CASE_COORDINATES),
        "postcode_crash": (("9000", "0800"), (None, "900", "9000\n")),
    },
    "atmospheric_cond": {
        "atmosph_cond": (("1", "01", "2", "3", "4"), EDGE_CASE_NUMBERS),
        "atmosph_cond_seq": (("0", "1"), EDGE_CASE_NUMBERS),
        "atmosph_cond_desc": (WEATHER_CONDITIONS, (None,)),
    },
    "road_surface_cond": {
        "surface_cond": (("1", "2", "3"), EDGE_CASE_NUMBERS),
        "surface_cond_desc": (
            ("Dry", "Wet", "Icy", "Unk.", "Oily", None, None, None),
            ("",),
        ),
    },
    "sub_dca": {
        "sub_dca_code": (("A01", "a01", "B02"), (None, "")),
        "sub_dca_code_desc": (("Left", "Right", "Left + Right"), (None,)),
    },
    "person": {
        "person_id": (("A", "B", "C", "01", "1", "2", "3"), (None, "")),
        "vehicle_id": (("A", "B", "a", None), ("",)),
        "sex": (("M", "F", "U", None), ("m", "")),
        "age_group": (
            ("5-12", "05-12", "70+", "Unknown", None),
            ("", " 5", "1234567890+"),
        ),
        "inj_level": (("1", "2", "3", "4", "02"), EDGE_CASE_NUMBERS),
        "road_user_type": (("1", "2", "7"), EDGE_CASE_NUMBERS),
        "road_user_type_desc": (
            ("Pedestrians", "Motorists", "Unknown", None),
            ("pedestrians",),
        ),
        "helmet_belt_worn": (("1", "2"), EDGE_CASE_NUMBERS),
        "taken_hospital": (("Y", "N", None), ("y", "")),
    },
    "vehicle": {
        "vehicle_id": (("A", "B", "C", "D"), (None, "")),
        "vehicle_type": (("01", "1", "10", "13", "99", "27", None), ("",)),
        "vehicle_type_desc": (("Car", "Bike"), (None,)),
        "vehicle_year_manuf": (
            ("2015", "2026", "2027", "1901", "1900", "0", "02015"),
            EDGE_CASE_NUMBERS,
        ),
        "total_no_occupants": (("1", "03"), EDGE_CASE_NUMBERS),
    },
    "crash_lite": {
        "severity": (("Fatal accident", "Some harm"), (None,)),
        "light_condition": (("Day", "Dark"), (None,)),
        "lga_name": (AREAS, ("ELSEWHERE",)),
        "dtp_region": (("EAST", "WEST", None), ("Unknown",)),
        "deg_urban_name": (("TOWN", "CITY", None), ("",)),
        "latitude": ((*LATITUDES, None, None), EDGE_CASE_COORDINATES),
        "longitude": (LONGITUDES, EDGE_CASE_COORDINATES),
        "fatality": (("0", "1"), EDGE_CASE_NUMBERS),
    },
}
INVALID_DATES = (
    None,
    "2011-12-31",
    "2026-07-01",
    "2019-02-29",
    "2020",
    "2020-1-5",
    "0000-01-01",
)
BOUNDARY_DATES = (
    "2012-01-01",
    "2019-12-31",
    "2020-02-29",
    "2024-12-31",
    "2025-08-01",
    "2026-06-30",
)
EDGE_CASE_CRASH_NUMBERS = (
    None,
    "PENDING",
    "",
    "t20210000001",
    "T20210000001\n",
    make_crash_number(3),
)


def generate_messy_files(
    seed: int = 7, crashes: int = 700, last_year: int = 2026
) -> RawFiles:
    """Generate random rows with low-cardinality values to force duplicate keys and tied counts."""
    rng, files = random.Random(seed), RawFiles()
    for serial in range(1, crashes + 1):
        accident_no = _sample_value(
            rng, make_crash_number(serial), EDGE_CASE_CRASH_NUMBERS
        )
        crash = {**_random_column_values(rng, "accident"), **_random_person_counts(rng)}
        if rng.random() < 0.3:
            crash["node_id"] = str(1000 + serial)
        if rng.random() < 0.97:
            files.add(
                "accident",
                accident_no,
                accident_date=_random_date(rng, last_year),
                **crash,
            )
        for table in list(STAGED_COLUMNS)[1:]:
            for _ in range(rng.choice((0, 1, 1, 1, 2, 3))):
                row = _random_column_values(rng, table)
                if "node_id" in STAGED_COLUMNS[table]:
                    row["node_id"] = _sample_value(
                        rng, crash["node_id"], (*NODES, "555", None)
                    )
                for _ in range(_sample_value(rng, 1, (2, 3))):
                    files.add(table, accident_no, **row)
    files.add("person", files.crash(accident_date="2012-05-05"), **_UNCODED_ROAD_USER)
    _add_population(rng, files)
    _add_downloads(rng, files)
    for rows in files.rows.values():
        rng.shuffle(rows)
    return files


_UNCODED_ROAD_USER = {"road_user_type": "x", "road_user_type_desc": "Horse riders"}


def _sample_value(rng: random.Random, default: object, edge_cases: tuple) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.05 else default


def _random_column_values(rng: random.Random, table: str) -> dict[str, str | None]:
    choices = COLUMN_VALUE_CHOICES[table].items()
    return {
        name: _sample_value(rng, rng.choice(typical), edge_cases)
        for name, (typical, edge_cases) in choices
    }


def _random_person_counts(rng: random.Random) -> dict[str, str | None]:
    killed = rng.choice((0, 0, 1, 2, 900_000_000))
    seriously_injured = rng.choice((0, 1, 3))
    return {
        "no_persons_killed": str(killed),
        "no_persons_inj_2": f"0{seriously_injured}",
        "no_persons_not_inj": _sample_value(
            rng, "0", ("999999999", *EDGE_CASE_NUMBERS)
        ),
        "no_persons_inj_3": _sample_value(rng, "1", ("999999999",)),
        "no_persons": str(killed + seriously_injured + 1),
    }


def _random_date(rng: random.Random, last_year: int) -> str | None:
    """Return a random crash date, skipping 2015 and 2016 to leave a gap in time series."""
    year = rng.choice(
        [y for y in range(2012, min(last_year, 2025) + 1) if y not in (2015, 2016)]
    )
    crash_date = date(year, 1, 1) + timedelta(days=rng.randrange(0, 365, 5))
    boundaries = tuple(
        boundary for boundary in BOUNDARY_DATES if int(boundary[:4]) <= last_year
    )
    return _sample_value(
        rng, _sample_value(rng, crash_date.isoformat(), boundaries), INVALID_DATES
    )


def _add_population(rng: random.Random, files: RawFiles) -> None:
    councils = [
        *[("20001", "Kelvarra")] * 7,
        ("020002", "Greater Kelvarra (Sth.) "),
        ("28999", "Tella-Mir"),
        ("20000", None),
        ("29000", "Straße"),
        ("x", "Straße"),
    ]
    for code, name in councils:
        populations = (str(rng.randrange(50_000)) for _ in range(25))
        files.population(
            code, name, [_sample_value(rng, p, EDGE_CASE_NUMBERS) for p in populations]
        )
    files.population("21000", "Straße", ["500"])
    files.population("22000", "(Peak)", ["0"] * 25)


def _add_downloads(rng: random.Random, files: RawFiles) -> None:
    header = "ACCIDENT_NO,SUB_DCA_CODE,SUB_DCA_SEQ,SUB_DCA_CODE_DESC"
    contents = [
        "",
        "\ufeff",
        f"\n{header}\n",
        header,
        f'\ufeff{header}\r\nT1,"a,b","",\r\nT1,"say ""hi""\r\nagain", 01 ,NA',
        f'{header}\n,,,\n"""",é\\,#, \nT2,x,y,z\nT2,x,y,z\n',
        f"{header}\nT1,a,b\n",
        f"{header}\nT1,a,b,c,d\n",
        f"{header}\nT1,a,b,c\n\n",
        '\ufeff"Accident, No."," Sub-DCA code",sub  dca seq,__SUB_DCA_CODE_DESC\nT3,a,b,c\n',
        "sub_dca_code,accident_no,sub_dca_seq,sub_dca_code_desc\n",
        f"{header},ACCIDENT_NO\n",
        "accident_no,zebra,Apple,,sub_dca_seq\n",
    ]
    names = [
        *["sub_dca.csv"] * len(contents),
        "sub_dca.CSV",
        "tows.csv",
        ".csv",
        "notes.txt",
    ]
    for name, content in zip(names, [*contents, *[header] * 4]):
        downloaded_at = datetime(2026, 4, rng.randint(1, 2), rng.randint(0, 1))
        files.download(
            name,
            content,
            downloaded_at=downloaded_at,
            listed_bytes=rng.choice((None, 0, 3, 54)),
        )
    for _ in range(25):
        records = (
            {
                "accident_no": make_crash_number(
                    rng.choice((1, 2, 3, 4, 5, 6, 9001, 9002, 9003))
                ),
                "accident_time": f"{rng.randrange(26):02d}:{rng.randrange(60):02d}",
                "node_id": rng.choice(NODES),
                "severity": rng.choice(("1", "2", "x")),
            }
            for _ in range(rng.randrange(4))
        )
        last_modified = rng.choice((None, datetime(2026, 1, 1), datetime(2026, 2, 1)))
        content = make_crash_csv(*records) + rng.choice(("", "", "", "ragged\n"))
        files.download("accident.csv", content, source_last_modified=last_modified)
    files.rows["landing_file"] += files.rows["landing_file"][::4]
