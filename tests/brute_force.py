"""Slow, pure-Python reference implementations of the page and file queries, using the standard library's HTML parser."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser
from itertools import groupby
from formline.rules import NULL_MARKERS, RESULT_FIELDS
from tests.made_up import LINK, SECOND_CRAWL, TABLE, read_table

VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
CELL_COLUMNS = [
    "pos",
    "car_number",
    "driver",
    "team",
    "q1",
    "q2",
    "q3",
    "laps",
    "race_time",
    "points",
]


@dataclass
class Element:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(
            child if isinstance(child, str) else child.text for child in self.children
        )

    def all(self, tag: str, css_class: str | None = None) -> list["Element"]:
        elements = []
        for child in self.children:
            if isinstance(child, Element):
                is_match = child.tag == tag and css_class in (
                    None,
                    child.attributes.get("class"),
                )
                elements += [child] * is_match + child.all(tag, css_class)
        return elements


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("", {})]

    def handle_starttag(self, tag, attrs):
        element = Element(tag, {name: value or "" for name, value in attrs})
        self.open[-1].children.append(element)
        if tag not in VOID_TAGS:
            self.open.append(element)

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.open) if element.tag == tag
        ]
        if depths:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            self.open[-1].children.append(data)


@cache
def first(
    html: str | None, tag: str = "table", css_class: str | None = TABLE
) -> Element | None:
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return next(iter(builder.open[0].all(tag, css_class)), None)


def extract_cells(table: Element) -> list[str]:
    return [cell.text for cell in table.all("p")]


def extract_links(anchors: list[Element]) -> list[tuple[int, str, str]]:
    href_by_text = {
        a.text.strip(): a.attributes["href"]
        for a in anchors
        if "href" in a.attributes and a.text.strip()
    }
    return [
        (link_number, *link) for link_number, link in enumerate(href_by_text.items(), 1)
    ]


def split_table_rows(table: Element, width: int) -> list[tuple[int, list[str]]]:
    cells = [cell.replace("\xa0", " ") for cell in extract_cells(table)]
    cells[2::width] = [name[:-3] for name in cells[2::width]]
    return [
        (row, cells[row * width : (row + 1) * width])
        for row in range(1, len(cells) // width)
    ]


def era(season: int) -> tuple[str, int]:
    return (
        ("starting-grid", 5)
        if season <= 1982
        else ("qualifying/0", 6) if season <= 2005 else ("qualifying", 8)
    )


class Pages:
    """Each public method returns the expected rows for the query of the same name."""

    def __init__(self, tables_dir: str, before=None):
        self._folder = tables_dir
        self._sites = read_table(tables_dir, "result_sites")
        fetches = {
            fetch["fetch_id"]: fetch for fetch in read_table(tables_dir, "page_fetches")
        }
        self._attempts = defaultdict(list)
        self._current = {}
        for fetch in sorted(
            fetches.values(), key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"])
        ):
            if before is None or fetch["fetched_at"] < before:
                self._attempts[fetch["url"]].append(fetch)
                if fetch["http_status"] == 200:
                    self._current[fetch["url"]] = fetch

    def _table(self, url: str) -> Element | None:
        return first(self._current[url]["html"]) if url in self._current else None

    def _indexes(self, first_season: int):
        for site in self._sites:
            for season in range(first_season, 2025):
                yield site["site_id"], season, f"{site['base_url']}/{season}/"

    def _race_tables(self):
        return [
            (url, self._table(url))
            for url in self._current
            if "race-result" in url and self._table(url)
        ]

    def season_calendar(self):
        for site, season, base in self._indexes(1950):
            if table := self._table(base + "races"):
                for round_number, race, href in extract_links(table.all("a", LINK)):
                    yield site, season, race, round_number, base + href, (
                        base + href
                    ).replace("race-result", era(season)[0])

    def ingest_results(self):
        for (
            site,
            season,
            race,
            round_number,
            race_url,
            quali_url,
        ) in self.season_calendar():
            if season >= 2006 and self._table(race_url) and self._table(quali_url):
                for kind, url, width in (
                    ("quali", quali_url, 8),
                    ("race", race_url, 7),
                ):
                    for row, cells in split_table_rows(self._table(url), width):
                        record = dict(zip(RESULT_FIELDS[kind], cells))
                        yield site, season, round_number, race, kind, row, *(
                            record.get(name) or None for name in CELL_COLUMNS
                        )

    def ingest_rejects(self):
        required_pages = {
            (site, season, "index", base + "races")
            for site, season, base in self._indexes(2006)
        }
        required_pages |= {
            (site, season, kind, url)
            for site, season, _, _, kind, url, *_ in self.join_links_to_pages()
        }
        for *page_metadata, url in required_pages:
            if not self._table(url):
                attempts = self._attempts[url]
                reason = (
                    "no_table"
                    if url in self._current
                    else "bad_status" if attempts else "not_fetched"
                )
                yield *page_metadata, url, reason, len(attempts), (
                    attempts[-1]["http_status"] if attempts else None
                )

    def ingest_resume(self):
        counts = defaultdict(Counter)
        for site, season, round_number, race, kind, *_ in self.ingest_results():
            counts[site, season, race, round_number][kind] += 1
        return [
            (*event, count["quali"], count["race"]) for event, count in counts.items()
        ]

    def refresh_ingested_results(self):
        events = defaultdict(lambda: ([], []))
        for crawl_index, crawl in enumerate((Pages(self._folder, SECOND_CRAWL), self)):
            for site, season, _, race, *row in crawl.ingest_results():
                events[site, season, race][crawl_index].append(row)
        for event, (old, new) in events.items():
            change_type = (
                "added"
                if not old
                else "removed" if not new else "same" if old == new else "changed"
            )
            yield *event, change_type, len(old), len(new)

    def legacy_qualifying_rows(self):
        for site, season, race, round_number, _, url in self.season_calendar():
            if season <= 2005 and self._table(url):
                for row, cells in split_table_rows(self._table(url), era(season)[1]):
                    yield site, season, round_number, race, row, *era(season), cells

    def crawl_coverage(self):
        availability = defaultdict(list)
        for site, season, _, _, race_url, quali_url in self.season_calendar():
            availability[site, season].append(
                (bool(self._table(quali_url)), bool(self._table(race_url)))
            )
        for site, season, base in self._indexes(2006):
            events = availability[site, season]
            counts = (
                sum(quali for quali, _ in events),
                sum(race for _, race in events),
                sum(map(all, events)),
            )
            yield site, season, base + "races", bool(self._table(base + "races")), len(
                events
            ), *counts

    def result_page_cells(self):
        for url, fetch in self._current.items():
            table = self._table(url)
            yield url, fetch["fetch_id"], bool(table), table and extract_cells(table)

    def page_layout_audit(self):
        for site, season, race, _, race_url, quali_url in self.season_calendar():
            for kind, url, width in (
                ("quali", quali_url, era(season)[1]),
                ("race", race_url, 7),
            ):
                if table := self._table(url):
                    cell_count = len(table.all("p"))
                    malformed_rows = [
                        position
                        for position, row in enumerate(table.all("tr"), 1)
                        if len(row.all("p")) != width
                    ]
                    sizes = (
                        width,
                        cell_count,
                        max(cell_count // width - 1, 0),
                        cell_count % width,
                    )
                    yield site, season, race, kind, *sizes, len(malformed_rows), min(
                        malformed_rows, default=None
                    )

    def page_revisions(self):
        for url, attempts in self._attempts.items():
            valid_fetches = [
                fetch
                for fetch in attempts
                if fetch["http_status"] == 200 and first(fetch["html"])
            ]
            runs = [
                (cells, list(run))
                for cells, run in groupby(
                    valid_fetches, lambda fetch: extract_cells(first(fetch["html"]))
                )
            ]
            start_times = [run[0]["fetched_at"] for _, run in runs] + [None]
            for revision, (cells, run) in enumerate(runs, 1):
                yield url, revision, start_times[revision - 1], start_times[
                    revision
                ], len(run), len(cells)

    def stream_race_pages(self):
        for url, table in self._race_tables():
            for row, cells in split_table_rows(table, 7):
                yield url, row, self._current[url]["fetch_id"], *(
                    cell or None for cell in cells
                )

    def web_page_links(self):
        for page in read_table(self._folder, "pages"):
            if nav := first(page["html"], "nav", None):
                yield from (
                    (page["page_id"], *link) for link in extract_links(nav.all("a"))
                )

    def web_page_paragraphs(self):
        for page in read_table(self._folder, "pages"):
            if article := first(page["html"], "article", None):
                for paragraph_number, text in enumerate(extract_cells(article), 1):
                    yield page["page_id"], paragraph_number, text.replace("\xa0", " ")

    def html_select(self):
        for url, fetch_id, has_table, _ in self.result_page_cells():
            yield url, fetch_id, has_table, (
                len(self._table(url).all("tr")) if has_table else None
            )

    def html_links(self):
        for url in self._current:
            if url.endswith("/races") and self._table(url):
                for position, link in enumerate(self._table(url).all("a", LINK)):
                    yield url, position, link.text, link.attributes.get("href")

    def trim_link_text(self):
        return [
            (url, position, text, text.strip())
            for url, position, text, _ in self.html_links()
        ]

    def dedupe_links(self):
        urls = {url for url, *_ in self.html_links()}
        return [
            (url, *link)
            for url in urls
            for link in extract_links(self._table(url).all("a", LINK))
        ]

    def build_url(self):
        index_pages = {
            base + "races": (site, season, base)
            for site, season, base in self._indexes(1950)
        }
        for url, position, _, href in self.html_links():
            if url in index_pages:
                site, season, base = index_pages[url]
                yield site, season, position, href, (
                    None if href is None else base + href
                )

    def sibling_url(self):
        return {event[-2:] for event in self.season_calendar()}

    def join_links_to_pages(self):
        for (
            site,
            season,
            race,
            round_number,
            race_url,
            quali_url,
        ) in self.season_calendar():
            for kind, url in (
                (("quali", quali_url), ("race", race_url)) if season >= 2006 else ()
            ):
                fetch = self._current.get(url)
                fetch_fields = (
                    (fetch["fetch_id"], bool(self._table(url)))
                    if fetch
                    else (None, None)
                )
                yield site, season, round_number, race, kind, url, *fetch_fields

    def html_cells(self):
        return [
            (url, *cell)
            for url, _, _, cells in self.result_page_cells()
            for cell in enumerate(cells or [])
        ]

    def normalize_nbsp(self):
        return [(*row, row[-1].replace("\xa0", " ")) for row in self.html_cells()]

    def skip_header_cells(self):
        return [(url, extract_cells(table)[7:]) for url, table in self._race_tables()]

    def cells_to_rows(self):
        for url, table in self._race_tables():
            cells = extract_cells(table)
            yield from (
                (url, row, cells[row * 7 : row * 7 + 7])
                for row in range(1, len(cells) // 7)
            )

    def strip_code_suffix(self):
        return [
            (url, row, cells[2], cells[2][:-3])
            for url, row, cells in self.cells_to_rows()
        ]

    def tag_rows(self):
        for site, season, race, round_number, url, _ in self.season_calendar():
            if season >= 2006 and self._table(url):
                for row, cells in split_table_rows(self._table(url), 7):
                    yield site, season, round_number, race, row, *(
                        cell or None for cell in cells
                    )


def parse_typed_row(raw_row: dict[str, str | None]) -> dict | None:
    """Convert null markers to None and cast numeric fields. Return None if a numeric field fails to parse."""
    row = {
        name: None if text in NULL_MARKERS else text for name, text in raw_row.items()
    }
    for name in {"season", "car_number", "laps", "points"} & set(row):
        pattern, convert = (
            (r"-?[0-9]+(\.[0-9]+)?", float) if name == "points" else ("[0-9]{1,9}", int)
        )
        if row[name] is not None or name == "season":
            if not re.fullmatch(pattern, row[name] or ""):
                return None
            row[name] = convert(row[name])
    return row
