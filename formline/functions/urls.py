"""URL builders and expected table column counts for a results site's pages."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, replace, struct, when

from formline import rules

INDEX_PAGE = "races"
RACE_PAGE = "race-result"
RACE_COLUMN_COUNT = len(rules.RESULT_FIELDS[rules.RACE])
QUALI_PAGE = "qualifying"
QUALI_COLUMN_COUNT = len(rules.RESULT_FIELDS[rules.QUALI])

# Qualifying layouts before the knockout format: (first season, last season, page name, column count).
EARLY_QUALI_LAYOUTS = (
    (1950, 1982, "starting-grid", 5),
    (1983, 2005, "qualifying/0", 6),
)


def build_season_url(base_url: Column, season: Column, href: Column) -> Column:
    """Build the URL for a link on a season's index page. The sites expect plain concatenation."""
    return concat(base_url, lit("/"), season.cast("string"), lit("/"), href)


def index_url(base_url: Column, season: Column) -> Column:
    return build_season_url(base_url, season, lit(INDEX_PAGE))


def get_quali_layout(season: Column) -> Column:
    """Return a season's qualifying page name and column count as a struct of ``layout`` and ``width``."""

    def build_layout_struct(page: str, column_count: int) -> Column:
        return struct(lit(page).alias("layout"), lit(column_count).alias("width"))

    layout = build_layout_struct(QUALI_PAGE, QUALI_COLUMN_COUNT)
    for first_season, last_season, page, column_count in EARLY_QUALI_LAYOUTS:
        layout = when(
            season.between(first_season, last_season),
            build_layout_struct(page, column_count),
        ).otherwise(layout)
    return layout


def quali_url(race_url: Column, season: Column) -> Column:
    return replace(race_url, lit(RACE_PAGE), get_quali_layout(season)["layout"])
