"""Column expressions for flood zones and census areas."""

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, lit, struct, substring, when

# Flood map codes grouped by simplified flood zone.
ZONE_CODES = {
    "A": [f"A{number:02}" for number in range(1, 31)],
    "AH": ["AHB"],
    "AO": ["AOB"],
    "V": [f"V{number:02}" for number in range(1, 31)],
}

# Length of the census tract code prefix that identifies each geographic level.
AREA_DIGITS = {"tract": 11, "county": 5, "state": 2}
NATION = "US"


def flood_zone_type(code: Column) -> Column:
    """Return a map code's simplified zone. Codes not in ``ZONE_CODES``, such as A1 or a01, are returned unchanged."""
    return coalesce(
        *(when(code.isin(codes), zone) for zone, codes in ZONE_CODES.items()), code
    )


def is_tract_code(tract: Column) -> Column:
    """Check whether the value is exactly 11 ASCII digits."""
    return tract.rlike(r"\A[0-9]{11}\z")


def enclosing_areas(tract: Column, *levels: str) -> Column:
    """Return an array of (``level``, ``area``) structs for a tract, one per level: tract, county, state or nation."""
    areas = {
        level: substring(tract, 1, prefix_length)
        for level, prefix_length in AREA_DIGITS.items()
    }
    areas["nation"] = lit(NATION)
    return array(
        *(
            struct(lit(level).alias("level"), areas[level].alias("area"))
            for level in levels
        )
    )
