"""Station-code and coordinate rules shared by every feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer whitespace is any Unicode white space, tabs and newlines included, plus
# the ASCII separator controls that Python's str.strip also removes.
_OUTER_SPACE = r"^[\s\x1c-\x1f\x85]+|[\s\x1c-\x1f\x85]+$"
# Most delivered codes are clean already; a look at plain ASCII spares them the search for Unicode white space.
_NORMAL_CODE = r"^[!-`{-~]{3,}+\z"
_WITHOUT_SPACE = r"^[!-~]*+\z"


def normalize_code(code: Column | str) -> Column:
    """Trim outer whitespace, upper-case; NULL when fewer than three characters remain."""
    c = F.col(code) if isinstance(code, str) else code
    cleaned = F.upper(F.regexp_replace(c, "(?U)" + _OUTER_SPACE, ""))
    return F.when(c.rlike(_NORMAL_CODE), c).when(F.length(cleaned) >= 3, cleaned)


def trim_all(value: Column | str) -> Column:
    """Remove outer Unicode whitespace but keep case."""
    c = F.col(value) if isinstance(value, str) else value
    return F.when(c.rlike(_WITHOUT_SPACE), c).otherwise(F.regexp_replace(c, "(?U)" + _OUTER_SPACE, ""))


def valid_coordinates(lon: Column | str = "longitude", lat: Column | str = "latitude") -> Column:
    """Longitude in [-180, 180] and latitude in [-90, 90], bounds included; NULL gives false."""
    x = F.col(lon) if isinstance(lon, str) else lon
    y = F.col(lat) if isinstance(lat, str) else lat
    return F.coalesce(x.between(-180.0, 180.0) & y.between(-90.0, 90.0), F.lit(False))
