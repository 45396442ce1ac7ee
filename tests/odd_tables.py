"""Small test tables of edge-case rows. All names and malformed lines are synthetic."""

from __future__ import annotations

import json
from pathlib import Path
from random import Random

from tests.tables import (
    make_comment_line,
    day,
    make_file_rows,
    assign_pages,
    write_tables,
)

FUEL_HEADER = "MPG,CYLINDERS,DISPLACEMENT,HORSEPOWER,WEIGHT,ACCELERATION,MODELYEAR,NAME"
RATING_HEADER = "tconst\taverageRating\tnumVotes"

STOP_WORDS = [("the",), ("the",), ("of",), ("don't",), ("I",), ("a",)]
NOUN_FORMS = [
    *(
        (noun, None)
        for noun in "car car goose glass glasses leaf box axe ax axis fly man".split()
    ),
    ("geese", "goose"),
    ("geese", "goose"),
    ("axes", "axis"),
    ("axes", "ax"),
    ("boxes", "unlisted"),
    ("fly", "fly"),
]
TEXTS = [
    "",
    " \t ",
    "the of the",
    "The cars, the geese. Don't fly!",
    "the. x-ray -- x-ray I a",
    "glasses leaves boxes axes flies men carss",
    "no\u00a0break\u2003wide\u3000space\x1fsep\x85next zero\u200bwidth",
    "École ÉCOLE e\u0301cole 山雨 😠 \uff45 “quoted” ... ?!",
    "One. Two!  Three?\tFour.Five ! ",
    "cars " * 3000 + "geese",
]


def make_fuel_line(rng: Random, name: str, year: int) -> str:
    """Generate a CSV line with a realistic fuel economy test record."""
    weight = rng.randint(1800, 4800)
    displacement = rng.randint(70, 450)
    acceleration = rng.randint(90, 220) / 10
    mpg = 48 - weight / 160 - displacement / 90 + acceleration / 8 + rng.gauss(0, 1.5)
    cylinders = rng.choice([4, 6, 8])
    return (
        f"{mpg:.1f},{cylinders},{displacement},95,{weight},{acceleration},{year},{name}"
    )


def _comment_lines() -> list[tuple]:
    labels = ["000000", "110001", "000001", "011001"]
    valid_lines = [
        make_comment_line(t.replace(",", ";"), labels[i % 4])
        for i, t in enumerate(TEXTS)
    ]
    edge_case_lines = [
        "",
        ",,,,,,,,",
        "short,t,0,0,0,q,0,0",
        "one, two,t,0,0,0,q,0,0,0",
        "signs,t, +1 ,-0,01,q,000,0,1,extra,fields",
        "two,t,0,2,0,q,0,no,0",
        "minus,t,0,0,0,q,-1,0,0",
        "fraction,t,0,0,0,q,0,0,0.0",
        "tab,t,0,0,\t0,q,0,0,0",
        "wide digit,t,\uff11,0,0,q,0,0,0",
    ]
    file_rows = [
        *make_file_rows(
            "b.csv", [*valid_lines, valid_lines[3], *edge_case_lines], exported=2
        ),
        *make_file_rows("B.csv", valid_lines[2:6], exported=1, landed=20),
        *make_file_rows("\uff45.csv", valid_lines[3:5], exported=9),
        *make_file_rows("😠.csv", valid_lines[4:7], exported=12),
    ]
    return assign_pages(file_rows, [7, None, 7, 8])


def _comment_feed() -> list[tuple]:
    comments = [
        (
            index,
            [5, None, 6][index % 3],
            day(index + 1, 9.5),
            day(index + 1, 9.75),
            text,
        )
        for index, text in enumerate([*TEXTS, None, "Line one,\r\nline two\n"])
    ]
    timestamp_cases = [
        (100, 5, None, day(2), "undated"),
        (101, 5, day(9, 2.5), day(9, 3.5), "exactly an hour"),
        (102, 5, day(9, 2.5), day(9, 3.5001), "just late"),
        (103, 5, day(30), day(3), "clock far ahead"),
        (104, 5, day(1), day(20), "very late"),
    ]
    return [
        *comments,
        *timestamp_cases,
        *comments[3:6],
        *timestamp_cases[:3],
        timestamp_cases[0],
    ]


def _fuel_lines() -> list[tuple]:
    rng = Random(1)
    names = [
        "volta one",
        "Volta two",
        " VOLTA",
        "orbis\u00a0gt",
        "rare, with comma",
        "",
    ]
    valid_lines = [
        make_fuel_line(rng, names[i % 6 if i % 5 else 3], 70 + i % 4)
        for i in range(120)
    ]
    edge_case_lines = [
        "",
        FUEL_HEADER.lower(),
        "20,4,100,?,2500,15,75,unknown power",
        "20,4,100, ?,2500,15,75,padded marker",
        "20,?,100,90,2500,15,75,marker elsewhere",
        "NaN,4,1e3,90,2500,15,75,not numbers",
        "20.,4,.5,90,2500,15,75,bare points",
        " 0 ,+4,100.50,90,2500,15,69,zero",
        "20,4,100,90,2500,15,75",
        "20,4,100,90,2500,15,75,eight CYLINDERS",
    ]
    return [
        *make_file_rows("clean.csv", [FUEL_HEADER, *valid_lines[:2]], exported=1),
        *make_file_rows(
            "dirty.csv",
            [FUEL_HEADER, *valid_lines[2:60], *edge_case_lines],
            exported=2,
            landed=25,
        ),
        *make_file_rows(
            "repeats.csv",
            [FUEL_HEADER, *valid_lines[60:], FUEL_HEADER, valid_lines[60]],
            exported=9,
        ),
        *make_file_rows("header_only.csv", [FUEL_HEADER], exported=15),
    ]


def _car_lines() -> list[tuple]:
    def make_car_line(make: str, body: str, hp: str, mpg: str, price: str) -> str:
        return f"{make},gas,std,two,{body},rwd,six,{hp},5000,{mpg},30,{price}"

    lines = [
        "MAKE,FUELTYPE,ASPIRE,DOORS,BODY,DRIVE,CYLINDERS,HP,RPM,MPG-CITY,MPG-HWY,PRICE",
        *[make_car_line("volta", "sedan", "207", "17", "34000")] * 2,
        make_car_line("volta", "sedan", "200", "19", "30500"),
        make_car_line("volta", "", " 215 ", "15", "39000.5"),
        make_car_line('"volta"', "wagon", "210.5", "22", "31000"),
        make_car_line("VOLTA", "wagon", "?", "22", '"12,400"'),
        make_car_line('"orbis, ltd"', "sedan", "90", "31", "9000"),
        make_car_line('"orbis, ltd"', '""', "120", "25", "14000"),
        make_car_line("", "sedan", "+300", "11", "50000"),
        make_car_line("FUELTYPE test", "sedan", "250", "12", "45000"),
        make_car_line("#hash", "sedan", "9" * 30, "12", "") + ",surplus" * 25_000,
        "volta,gas,std,two,sedan,rwd,six,230",
        "volta,gas",
        "",
        "   ",
    ]
    return [
        *make_file_rows("cars.csv", lines),
        *make_file_rows("no_header.csv", lines[1:4]),
    ]


def _ad_lines() -> list[tuple]:
    lines = [
        "User ID,Gender,Age,EstimatedSalary,Purchased",
        *["7000000001,Male,39,2147483647,1"] * 2,
        "7000000001,male,31,20001,0",
        "7000000002,MALE, 30 ,-3,0,retry",
        ",,31.5,n/a,1",
        "99999999999999999999,Female,-1,2147483648,1",
        '7000000003,Female,35,"48,000",0',
        "7000000004,Female,29",
        "7000000005,Female,44,50000,2",
        "7000000006,Female,44,50000,",
        "",
        " ",
    ]
    return [
        *make_file_rows("b.csv", lines),
        *make_file_rows("B.csv", lines[1:], landed=9),
    ]


def _employee_lines() -> list[tuple]:
    def make_employee_line(
        deptid: object, age: object, salary: object, **overrides: object
    ) -> str:
        fields = {"name": 'Zoë "Z"', "gender": "female", "deptid": deptid, "age": age}
        return json.dumps({**fields, "salary": salary, **overrides})

    lines = [
        *[make_employee_line("100", "40", "4000.5")] * 2,
        make_employee_line("100", "9", "10000", gender="Female"),
        make_employee_line("100", " 40.0 ", "4,200", gender=""),
        make_employee_line(
            100, 31, 4000, desk={"name": "east", "age": 3}, skills=["a"], remote=True
        ),
        make_employee_line("200", "30", "-1", gender=None, bonus=1.5),
        make_employee_line("200", "55", None),
        make_employee_line("0100", "40\n", "900"),
        make_employee_line("300", "unknown", ""),
        make_employee_line(None, "60", "5000"),
        ' { "Name" : "wrong case", "deptid" : "999", "age" : "41" } ',
        "{}",
        "",
        " ",
        "null",
        "42",
        "export aborted",
        '{"name": "cut off", "age": "4',
        '{"name": "trailing"} text',
        '{"name": "first"}{"name": "second"}',
        '{"name": "first"},{"name": "second"}',
        '{"name": "tail of a list"}]}',
        '[{"name": "in a list"}]',
        "{'name': 'single quotes'}",
        '{"name": "bad escape\\q}',
    ]
    return [
        *make_file_rows("a.json", lines),
        *make_file_rows("b.json", lines[:5], exported=2, landed=28),
    ]


def _title_lines() -> list[tuple]:
    def make_title_line(title_id: str, name: str, year: str, genres: str) -> str:
        return "\t".join(
            [title_id, "movie", name, name, "0", year, r"\N", " 90 ", genres]
        )

    header = (
        "tconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\t"
        "startYear\tendYear\truntimeMinutes\tgenres"
    )
    initial_lines = [
        header,
        make_title_line("t1", "Old name", "1999", "Drama"),
        make_title_line("t2", '"Lone quote', "2147483648", "Drama,,Drama,War"),
        make_title_line("t3", "Tab\tinside", "1985", "War"),
        make_title_line("t4", "", "-5", r"\N"),
        make_title_line("t5", "Before time", "-5", "War"),
        make_title_line(r"\N", "No key", "2000", "Drama"),
        "t6\tshort",
        header,
        "",
    ]
    update_lines = [
        header.upper(),
        make_title_line("t1", "Newer", "2001", "War"),
        make_title_line("t1", r"\N", "", "War"),
    ]
    return [
        *make_file_rows("t2.tsv", update_lines, exported=5),
        *make_file_rows("t1.tsv", initial_lines, landed=20),
    ]


def _crew_lines() -> list[tuple]:
    header = "tconst\tdirectors\twriters"
    initial_lines = [
        header,
        "t1\tp1,,p1\tp9",
        "t2\tp1,p2\t\\N",
        "t5\tp2\tp3,p3",
        "t4\tp7",
        "t99\t\tp4,p3",
    ]
    update_lines = [
        header,
        "t1\tp1\tP0",
        "\\N\tp7\tp1",
        "\tp7\tp1",
        "t6\t\\N\t\\N\tsurplus",
        "",
    ]
    return [
        *make_file_rows("c1.tsv", initial_lines),
        *make_file_rows("c2.tsv", update_lines, exported=3),
    ]


def _rating_lines() -> list[tuple]:
    update_lines = [
        RATING_HEADER,
        "t1\t7.1\t100",
        "t1\t7.4\t150",
        "t2\t7.4\t150",
        "t4\t5\t0",
    ]
    malformed_lines = [
        "t1\t\\N\t900",
        "t2\t7,4\t900",
        "t5\t9.9\t2147483648",
        "\\N\t5.0\t5",
        "t5\t5.0",
        "",
    ]
    initial_lines = [
        RATING_HEADER,
        "t1\t1.0\t1",
        "t5\t 6.5 \t2147483647\trecount",
        "t77\t8.0\t500",
    ]
    return [
        *make_file_rows("r2.tsv", [*update_lines, *malformed_lines], exported=10),
        *make_file_rows("r1.tsv", initial_lines, exported=2, landed=25),
        *make_file_rows(
            "misfiled.tsv", ["tconst\tdirectors\twriters", "t1\tp1\tp2"], exported=18
        ),
        *make_file_rows("headless.tsv", ["t2\t1.0\t1"], exported=19),
    ]


def write_edge_case_tables(folder: Path) -> str:
    """Write all edge-case input tables to ``folder`` and return its path."""
    documents = [
        *TEXTS,
        None,
        "\n",
        "a\r\n\r\nb\rc\n\r",
        "Line one.\nLine two\nends here\n\n",
    ]
    return write_tables(
        folder,
        comment_lines=_comment_lines(),
        comment_feed=_comment_feed(),
        fuel_lines=_fuel_lines(),
        car_lines=_car_lines(),
        ad_lines=_ad_lines(),
        employee_lines=_employee_lines(),
        title_lines=_title_lines(),
        crew_lines=_crew_lines(),
        rating_lines=_rating_lines(),
        stop_words=STOP_WORDS,
        noun_forms=NOUN_FORMS,
        depts=[
            ("100", "Audit"),
            ("100", "Audit"),
            ("200", None),
            (None, "Lost"),
            ("400", "Empty"),
        ],
        documents=list(enumerate([*documents, documents[3]])),
        labels=[
            (0, 0),
            (3, 1),
            (4, None),
            (5, 2),
            (6, 0),
            (8, 1),
            (10, 1),
            (999, 1),
            (998, None),
        ],
    )
