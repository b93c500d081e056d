"""Column expressions shared by the jobs; all but text normalisation run inside the JVM."""

from tablewright.functions.incident_time import INCIDENT_TIME_PATTERN, hour_of_incident, parse_incident_time
from tablewright.functions.keyed_draw import keyed_uniform

__all__ = ["INCIDENT_TIME_PATTERN", "hour_of_incident", "parse_incident_time", "keyed_uniform"]
