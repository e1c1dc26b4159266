"""Small input tables for the tests. All names, results, pages and corrupted bytes are synthetic."""

import random
from datetime import datetime, timedelta
from html import escape
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from formline.operators.pages import DEFAULT_MARKUP
from formline.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
FIRST_CRAWL = datetime(2025, 1, 6)
SECOND_CRAWL = datetime(2025, 1, 20)
TABLE = DEFAULT_MARKUP.table_class
LINK = DEFAULT_MARKUP.link_class

# The last two names sort in opposite orders by code point and by UTF-16 code unit.
DRIVERS = [
    "Ann",
    "ann",
    "Ann ",
    "Bo, Jr.",
    'Cé "Ace"',
    "Ce\u0301",
    "Šime",
    "",
    "NA",
    "\uff3aed",
    "\U0001d419ed",
]
TEAMS = [
    "Red Fast",
    "Red Quick",
    "Red",
    "Blue\nWorks",
    "Privateer",
    "Privateer",
    "Green & Co",
]
RACES = ["Spain", "Italy", "Alps", "spain", "Île"]
ALIASES = {
    "Red Fast": "Red",
    "Red Quick": "Red",
    "Red": "Crimson",
    "Self": "Self",
    "To Self": "Self",
    "Loop B": "Loop C",
    "Loop C": "Loop D",
    "Loop D": "Loop B",
    "A Way In": "Loop D",
}


def write_tables(tables_dir: Path, **tables: list[dict]) -> str:
    """Write every input table as Parquet. Omitted tables are empty and missing values are null."""
    tables_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(","))
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            tables_dir / f"{name}.parquet",
        )
    return str(tables_dir)


def read_table(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def make_results_page(rows: list[list[str]], num_columns: int) -> str:
    cells = (
        "".join(f"<td><p>{escape(cell)}</p></td>" for cell in row)
        for row in [["H"] * num_columns, *rows]
    )
    html_rows = (f"<tr>{row}</tr>" for row in cells)
    return f'<html><body><p>Intro<br><table class="{TABLE}">{"".join(html_rows)}</table><p>Footer</p></body></html>'


def make_index_page(links: list[tuple[str, str | None]]) -> str:
    link_attrs = (
        (name, f' href="{escape(href)}"' if href else "") for name, href in links
    )
    anchors = (
        f'<a class="{LINK}"{href_attr}>{name}</a>' for name, href_attr in link_attrs
    )
    return f'<a class="{LINK}" href="outside">Outside</a><table class="{TABLE}"><a href="x">Other</a>{"".join(anchors)}'


def _maybe_inject_edge_case(
    rng: random.Random, default, *edge_cases, chance: float = 0.08
):
    return rng.choice(edge_cases) if rng.random() < chance else default


def _make_lap_time(rng: random.Random) -> str | None:
    lap_time = rng.choice(
        [
            f"1:2{rng.randrange(3)}.{rng.choice(['4', '400', '050'])}",
            "59.900",
            None,
            "DNF",
            "DEL",
        ]
    )
    return _maybe_inject_edge_case(
        rng,
        lap_time,
        "1:23",
        "dnf",
        "1:23.456\n",
        "1:2:3.4",
        "",
        "١.5",
        "999999999:0.0",
        chance=0.03,
    )


def _make_result(rng: random.Random, entry: dict, position: int) -> dict:
    """Build a row with both qualifying and race columns. Each table's schema selects its columns on write."""
    row = entry | _maybe_inject_edge_case(
        rng, {}, {"team": "Other"}, {"car_number": 99}, {"car_number": None}
    )
    jittered_position = str(max(1, position + rng.randrange(-2, 2)))
    row["pos"] = _maybe_inject_edge_case(
        rng,
        jittered_position,
        "NC",
        "DQ",
        "RT",
        "EX",
        "DSQ",
        "01",
        "0",
        " 1",
        None,
        chance=0.2,
    )
    row["race_time"] = rng.choice(
        ["+1 lap", "+1 lap", "DNF", "DNS", "dnf", None, ' a,"b"\r\n']
    )
    row["points"] = rng.choice([0.0, 0.5, 10.0, 25.0, -1.0, None])
    return row | {
        "q1": _make_lap_time(rng),
        "q2": _make_lap_time(rng),
        "q3": _make_lap_time(rng),
        "laps": _maybe_inject_edge_case(rng, 9, None),
    }


def _results(rng: random.Random) -> tuple[list[dict], list[dict]]:
    events = [
        (season, race)
        for season in (2016, 2017, 2019, 2020, 2021, 2023, 2024, 2025)
        for race in RACES
    ]
    events.sort(key=lambda event: event[0] + rng.random() * 2.5)
    quali_rows, race_rows = [], []
    for season, name in events:
        drivers = rng.sample(DRIVERS, rng.randrange(1, len(DRIVERS)))
        has_race_results = rng.random() < 0.85
        for position, driver in enumerate(drivers, 1):
            entry = {
                "season": season,
                "race": _maybe_inject_edge_case(rng, name, None, chance=0.03),
                "driver": _maybe_inject_edge_case(rng, driver, None),
                "team": _maybe_inject_edge_case(rng, rng.choice(TEAMS), None),
                "car_number": _maybe_inject_edge_case(rng, position, None),
            }
            quali_copies, race_copies = _maybe_inject_edge_case(
                rng, 1, 0, 2, 3
            ), has_race_results * _maybe_inject_edge_case(rng, 1, 0, 2, 2, chance=0.3)
            quali_rows += [
                _make_result(rng, entry, position) for _ in range(quali_copies)
            ]
            race_rows += [
                _make_result(rng, entry, position) for _ in range(race_copies)
            ]
    for table in (quali_rows, race_rows):
        for i, row in enumerate(table):
            row["row_id"] = (
                (i + _maybe_inject_edge_case(rng, 0, 9, 40, 500)) * 2**33 + i - 2**36
            )
            row["scraped_at"] = datetime(2020, 3, 8, 2, 30) + timedelta(
                days=rng.randrange(100)
            )
        rng.shuffle(table)
    return quali_rows, race_rows


def _make_tips(rng: random.Random, quali_rows: list[dict]) -> list[dict]:
    tips = [
        {
            "tipster": rng.choice(["owl", "fox", "Owl"]),
            "race": row["race"],
            "season": _maybe_inject_edge_case(rng, row["season"], None),
            "driver": row["driver"],
            "score": rng.choice(
                [1.0, 1.0, 2.5, -3.0, 0.0, None, float("nan"), float("inf")]
            ),
            "issued_at": FIRST_CRAWL + timedelta(days=rng.randrange(3)),
        }
        for row in rng.choices(quali_rows, k=700)
    ]
    return tips + tips[:30]


def _make_event_page(rng: random.Random, num_columns: int) -> str:
    rows = []
    for car_number, driver in enumerate(
        DRIVERS[: _maybe_inject_edge_case(rng, 7, 0, 1)], 1
    ):
        name = _maybe_inject_edge_case(
            rng, driver.replace(" ", "\xa0") + "AB\U0001d419", "AB"
        )
        result_cells = (
            [
                "9",
                rng.choice(["DNF", "+1 lap", ""]),
                _maybe_inject_edge_case(rng, "12.5", "x", "NA"),
            ]
            if num_columns == 7
            else []
        )
        result_cells = result_cells or [_make_lap_time(rng) or "" for _ in range(3)] + [
            _maybe_inject_edge_case(rng, "9", "many", "")
        ]
        rows.append(
            [
                _maybe_inject_edge_case(rng, str(car_number), "NC", "1"),
                str(car_number),
                name,
                TEAMS[car_number % 4],
                *result_cells,
            ][:num_columns]
        )
    page = make_results_page(rows, num_columns)
    edge_case_pages = [
        page.replace("</p></td>", "</td>"),
        page.replace("<p>9</p>", "9", 1),
        page.replace("<p>", "<P class=x>").replace("<table", "<TABLE"),
        page[: page.rfind("<td>")],
        f"<!-- {make_results_page([], 3)} --><script>\"<table class='{TABLE}'>\"</script>{page}{make_results_page(rows, 2)}",
        page.replace(TABLE, TABLE + " more"),
        None,
    ]
    return _maybe_inject_edge_case(rng, page, *edge_case_pages, chance=0.3)


def _make_fetches(rng: random.Random) -> list[dict]:
    fetches = []

    def add_fetch_attempts(url: str, render) -> None:
        html = render()
        for _ in range(
            _maybe_inject_edge_case(rng, rng.choice([1, 1, 2]), 0, 6, chance=0.15)
        ):
            html = _maybe_inject_edge_case(rng, html, render(), chance=0.5)
            crawl_start = _maybe_inject_edge_case(
                rng, FIRST_CRAWL, SECOND_CRAWL, chance=0.25
            )
            fetch = {
                "url": url,
                "fetched_at": crawl_start + timedelta(minutes=30 * rng.randrange(4)),
                "html": html,
            }
            status = _maybe_inject_edge_case(rng, 200, None, 204, 404, 429, chance=0.15)
            fetches.append(fetch | {"host_name": url[8:21], "http_status": status})

    def make_links() -> list[tuple[str, str | None]]:
        race_links = [
            (
                _maybe_inject_edge_case(rng, name, f"&nbsp;{name} \n", chance=0.5),
                f"{name}/race-result?a&b",
            )
            for name in RACES
        ]
        edge_case_links = [
            ("Spain", "Italy/race-result?a&b"),
            ("No link", None),
            (" ", "blank"),
            ("Plain", "plain"),
        ]
        return rng.sample(race_links, 4) + rng.sample(edge_case_links, 2)

    legacy_quali_formats = {1982: ("starting-grid", 5), 2005: ("qualifying/0", 6)}
    for site in (1, 2):
        for season in (1982, 2005, 2006, 2020, 2021, 2024, 2025):
            base_url = f"https://site{site}.example/r/{season}"
            add_fetch_attempts(
                f"{base_url}/races", lambda: make_index_page(make_links())
            )
            for name in RACES:
                for page, num_columns in (
                    ("race-result", 7),
                    legacy_quali_formats.get(season, ("qualifying", 8)),
                ):
                    add_fetch_attempts(
                        f"{base_url}/{name}/{page}?a&b",
                        lambda num_columns=num_columns: _make_event_page(
                            rng, num_columns
                        ),
                    )
    rng.shuffle(fetches)
    fetches_with_ids = [
        fetch | {"fetch_id": fetch_id} for fetch_id, fetch in enumerate(fetches)
    ]
    return fetches_with_ids + fetches_with_ids[:25]


def _make_web_pages(rng: random.Random) -> list[dict]:
    fragments = [
        "<nav>",
        "</nav>",
        "<article>",
        "</article>",
        "<p>",
        "<p>",
        "</p>",
        "<b>",
        "</b>",
        "<br>",
        "</a>",
        "</a>",
    ]
    fragments += ["<a href=/one>", "<A HREF='x?a&amp;b'>", '<a href="">', "<a>"]
    fragments += ["One", " Two&nbsp;", "&lt;", "<!-- <p> -->"]
    pages = [
        {"page_id": page_id, "html": "".join(rng.choices(fragments, k=60))}
        for page_id in range(40)
    ]
    return pages + [{"page_id": -1, "html": None}, {"page_id": -2, "html": ""}]
