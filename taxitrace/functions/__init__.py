"""Column expressions shared by the jobs: distances and wire-text parsing."""

from taxitrace.functions.geo import EARTH_RADIUS_KM, great_circle_km
from taxitrace.functions.text import (
    parse_decimal,
    parse_long,
    strip_control_edges,
)

__all__ = [
    "EARTH_RADIUS_KM",
    "great_circle_km",
    "parse_decimal",
    "parse_long",
    "strip_control_edges",
]
