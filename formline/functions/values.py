"""Parse numbers, positions and lap times from scraped text. Unparseable text yields null."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, substring_index, when

from formline import rules

_UNSIGNED_INT_PATTERN = r"\A[0-9]{1,9}\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_LAP_TIME_PATTERN = r"\A([0-9]{1,9}:)?[0-9]{1,9}\.[0-9]{1,9}\z"


def without_null_markers(text: Column) -> Column:
    return when(~text.isin(*rules.NULL_MARKERS), text)


def parse_unsigned_int(text: Column) -> Column:
    """Parse one to nine ASCII digits as an int. Unlike a cast, this rejects signs and spaces."""
    return when(text.rlike(_UNSIGNED_INT_PATTERN), text.try_cast("int"))


def decimal_number(text: Column) -> Column:
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def position(text: Column, unplaced: int = rules.UNPLACED_POSITION) -> Column:
    """Parse a position as an int, mapping the status codes of unclassified cars to ``unplaced``."""
    return when(text.isin(*rules.UNPLACED_CODES), unplaced).otherwise(
        parse_unsigned_int(text)
    )


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def win_flag(finish_position: Column) -> Column:
    return flag(finish_position == 1)


def retirement_flag(race_time: Column) -> Column:
    """Return 1 if a car did not finish or did not start. Disqualifications do not count as retirements."""
    return flag(race_time.isin(*rules.RETIREMENT_CODES))


def is_valid_session_result(text: Column) -> Column:
    """Check whether a qualifying result is null, a known status code or a lap time."""
    return (
        text.isNull() | text.isin(*rules.NO_TIME_CODES) | text.rlike(_LAP_TIME_PATTERN)
    )


def lap_seconds(text: Column) -> Column:
    """Convert ``[minutes:]seconds.milliseconds`` to seconds.

    The last part is a millisecond count, not a decimal fraction: 1:23.4 is 83.004.
    """
    minutes_seconds = substring_index(text, ".", 1)
    minutes = when(
        minutes_seconds.contains(":"),
        substring_index(minutes_seconds, ":", 1).try_cast("long"),
    ).otherwise(0)
    seconds = substring_index(minutes_seconds, ":", -1).try_cast("long")
    milliseconds = substring_index(text, ".", -1).try_cast("long")
    return when(
        text.rlike(_LAP_TIME_PATTERN), minutes * 60 + seconds + milliseconds / 1000
    )


def session_seconds(text: Column, no_time: float = rules.NO_TIME_SECONDS) -> Column:
    """Return a session's lap time in seconds, defaulting to ``no_time``, a sentinel slower than any real lap."""
    return coalesce(lap_seconds(text), lit(no_time))


def forward_fill_sessions(*sessions: Column) -> list[Column]:
    """Forward-fill each null knockout session with the most recent non-null result."""
    return [coalesce(*sessions[index::-1]) for index in range(len(sessions))]
