"""Rules for interpreting laboratory results: non-detects, water type and unit basis."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnotnull, lit, lower, replace, when


@dataclass(frozen=True)
class Chemical:
    """Unit metadata for a chemical reported as either elemental mass or whole-ion mass.

    The tokens are matched against ``unit_key``; ``mass_ratio`` is ion mass divided by element mass.
    """

    std_unit: str
    elemental_token: str
    compound_token: str
    mass_ratio: float
    atomic_weight: float


# Unit tokens and masses of nitrate (as N or NO3) and orthophosphate (as P or PO4).
CHEMICALS = {
    "nitrate": Chemical(
        "mg/L as N", "asn", "asno3", mass_ratio=4.4268, atomic_weight=14.007
    ),
    "ortho": Chemical(
        "mg/L as P", "asp", "aspo4", mass_ratio=3.066, atomic_weight=30.974
    ),
}

# Substrings that identify the water type; the first matching type takes precedence.
WATER_KEYWORDS = {
    "groundwater": ("ground", "well", "spring", "aquifer"),
    "surface_water": (
        "surface",
        "stream",
        "river",
        "lake",
        "reservoir",
        "wetland",
        "estuar",
    ),
}

NONDETECT_PHRASE = "not detected"

# Drinking water limit for nitrate, in mg/L as N.
NITRATE_LIMIT = 10.0


def get_chemical_property(chemical: Column, name: str) -> Column:
    """Look up the named ``Chemical`` attribute for each row's chemical."""
    return coalesce(
        *(when(chemical == key, getattr(spec, name)) for key, spec in CHEMICALS.items())
    )


def is_nondetect(condition: Column) -> Column:
    """Return whether the detection condition indicates a non-detect. Never null."""
    return coalesce(lower(condition).contains(NONDETECT_PHRASE), lit(False))


def is_censored() -> Column:
    """Return whether a typed result is left-censored, i.e. a non-detect with a known reporting limit."""
    return col("is_nondetect") & isnotnull("rl_raw")


def value_for_stats() -> Column:
    """Return half the reporting limit for censored results, ignoring any reported value; otherwise the raw value."""
    return when(is_censored(), col("rl_raw") / 2).otherwise(col("value_raw"))


def water_type(description: Column) -> Column:
    """Infer the water type from a lowercase description, or return null if no keyword matches."""
    matches = {
        name: reduce(or_, map(description.contains, keywords))
        for name, keywords in WATER_KEYWORDS.items()
    }
    return coalesce(*(when(match, name) for name, match in matches.items()))


def unit_key(unit: Column) -> Column:
    """Normalize a unit by lowercasing it and removing spaces. Null becomes an empty string."""
    return replace(lower(coalesce(unit, lit(""))), lit(" "))


def unit_basis(chemical: Column, normalized_unit: Column) -> Column:
    """Classify a ``unit_key`` as ``compound``, ``elemental`` or ``none``, ignoring magnitude (mg, ug)."""
    return (
        when(
            normalized_unit.contains(get_chemical_property(chemical, "compound_token")),
            "compound",
        )
        .when(
            normalized_unit.contains(
                get_chemical_property(chemical, "elemental_token")
            ),
            "elemental",
        )
        .otherwise("none")
    )


def elemental_value(chemical: Column, basis: Column, value: Column) -> Column:
    """Convert the value to an elemental basis, or return null if the unit specifies no basis."""
    return value / when(basis == "elemental", 1.0).when(
        basis == "compound", get_chemical_property(chemical, "mass_ratio")
    )
