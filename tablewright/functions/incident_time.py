"""Incident time text to wall-clock time.

Incident times are written as ``M/d/yy H:mm`` (month, day and hour of one or
two digits, minutes of two, a two-digit year meaning 20yy, 24-hour clock) and
carry no time zone.  They are parsed into ``timestamp_ntz`` so that the hour
stays the one written, whatever the session time zone: ``3/10/24 2:30`` lies in
a daylight-saving gap in many zones but remains hour 2 here.

Text that does not match the whole pattern (other layouts, surrounding spaces,
empty text) or names an impossible date or time becomes null rather than
raising, so one bad row never stops a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whole-text pattern of an incident time: month/day/yy hour:minute.  ``\z`` is the very
# end of the text, where ``$`` would also match before a last line terminator.
INCIDENT_TIME_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})\z"


def parse_incident_time(text: Column | str) -> Column:
    """``timestamp_ntz`` of an incident time text, seconds zero; null when it does not parse.

    One regular-expression match checks the whole text; the numbers are then
    cut out with plain substring searches, and an impossible date or time
    gives null.
    """
    text = F.col(text) if isinstance(text, str) else text
    date_part = F.substring_index(text, " ", 1)
    time_part = F.substring_index(text, " ", -1)
    month = F.substring_index(date_part, "/", 1)
    day = F.substring_index(F.substring_index(date_part, "/", 2), "/", -1)
    year = F.substring_index(date_part, "/", -1)
    hour = F.substring_index(time_part, ":", 1)
    minute = F.substring_index(time_part, ":", -1)
    return F.when(
        text.rlike(INCIDENT_TIME_PATTERN),
        F.try_make_timestamp_ntz(
            F.lit(2000) + year.cast("int"),
            month.cast("int"),
            day.cast("int"),
            hour.cast("int"),
            minute.cast("int"),
            F.lit(0),
        ),
    )


def hour_of_incident(text: Column | str) -> Column:
    """Hour of the day (0-23) written in an incident time text, null when it does not parse."""
    return F.hour(parse_incident_time(text)).cast("int")
