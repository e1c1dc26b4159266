"""Constants that define how results are parsed and scored."""

# Seasons that are ingested by default, and all seasons that the sites publish.
SEASONS = range(2006, 2025)
ALL_SEASONS = range(1950, 2025)

# Models are trained on earlier seasons and evaluated from this season onwards.
FIRST_TEST_SEASON = 2021

# Position codes (not classified, disqualified, retired, excluded) and the numeric position they map to.
UNPLACED_CODES = ("NC", "DQ", "RT", "EX")
UNPLACED_POSITION = 26

# Race times that count as a retirement: did not finish, did not start.
RETIREMENT_CODES = ("DNF", "DNS")

# Codes for a qualifying session without a lap time, and their sentinel value: 99999:99.999 in seconds.
NO_TIME_CODES = ("DNF", "DNS", "DEL")
NO_TIME_SECONDS = 6000039.999

# Recent form is the mean finishing position over this many previous races.
FORM_LENGTH = 6

# Default team name for entrants without a team.
NO_TEAM = "Privateer"

# Strings treated as null in a CSV field or an HTML table cell.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# An event is one race in one season; a start is one entrant's participation in an event.
EVENT_KEY = ["season", "race"]
START_KEY = ["season", "race", "driver"]

# The two result kinds and their fields, in the column order of the source pages.
QUALI = "quali"
RACE = "race"
RESULT_FIELDS = {
    QUALI: ["pos", "car_number", "driver", "team", "q1", "q2", "q3", "laps"],
    RACE: ["pos", "car_number", "driver", "team", "laps", "race_time", "points"],
}
KINDS = tuple(RESULT_FIELDS)
