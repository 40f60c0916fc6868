"""Default region lookup tables. Every job takes its lookups as input, so custom tables can be used instead."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.sources.tables import literal_table

# The administrative regions of the Philippines by island group, each with its accepted spellings.
REGIONS = {
    "Luzon": {
        "Region I - Ilocos Region": (
            "Region I",
            "Reg. I - Ilocos",
            "REGION I - ILOCOS REGION",
            "Region 1 - Ilocos Region",
        ),
        "Region II - Cagayan Valley": (
            "Region II",
            "Reg. II - Cagayan Valley",
            "REGION II",
            "Region 2",
        ),
        "Region III - Central Luzon": (
            "Region III",
            "Reg. III",
            "REGION III - CENTRAL LUZON",
            "Region 3",
        ),
        "Region IV-A - CALABARZON": (
            "Region IV-A",
            "Reg. IV-A",
            "REGION IVA",
            "Region 4A - CALABARZON",
            "IVA",
        ),
        "Region IV-B - MIMAROPA": ("Region IV-B", "Reg. IV-B", "MIMAROPA", "Region 4B"),
        "Region V - Bicol Region": ("Region V", "Bicol", "REGION V", "Region 5"),
        "NCR - National Capital Region": (
            "NCR",
            "National Capital Region",
            "Metro Manila",
            "NCR - Metro Manila",
        ),
        "CAR - Cordillera Administrative Region": (
            "CAR",
            "Cordillera",
            "CAR Region",
            "Cordillera Administrative Region",
        ),
    },
    "Visayas": {
        "Region VI - Western Visayas": (
            "Region VI",
            "Western Visayas",
            "REGION VI",
            "Region 6",
        ),
        "Region VII - Central Visayas": (
            "Region VII",
            "Central Visayas",
            "REGION VII",
            "Region 7",
        ),
        "Region VIII - Eastern Visayas": (
            "Region VIII",
            "Eastern Visayas",
            "REGION VIII",
            "Region 8",
        ),
    },
    "Mindanao": {
        "Region IX - Zamboanga Peninsula": (
            "Region IX",
            "Zamboanga",
            "REGION IX",
            "Region 9",
        ),
        "Region X - Northern Mindanao": (
            "Region X",
            "Northern Mindanao",
            "REGION X",
            "Region 10",
        ),
        "Region XI - Davao Region": ("Region XI", "Davao", "REGION XI", "Region 11"),
        "Region XII - SOCCSKSARGEN": ("Region XII", "SOCC", "REGION XII", "Region 12"),
        "Region XIII - Caraga": ("Region XIII", "Caraga", "REGION XIII", "Region 13"),
        "BARMM - Bangsamoro Autonomous Region": (
            "BARMM",
            "ARMM",
            "Bangsamoro",
            "BARMM Region",
        ),
    },
}


def default_aliases(spark: SparkSession) -> DataFrame:
    """One row per accepted ``spelling`` with its ``region_name``. An official name is not itself a spelling."""
    regions = {
        name: spellings
        for group in REGIONS.values()
        for name, spellings in group.items()
    }
    rows = [
        (spelling, name)
        for name, spellings in regions.items()
        for spelling in spellings
    ]
    return literal_table(spark, rows, "spelling", "region_name")


def default_islands(spark: SparkSession) -> DataFrame:
    """Return one row per ``region_name`` with its ``island_group``."""
    rows = [
        (name, island_group)
        for island_group, names in REGIONS.items()
        for name in names
    ]
    return literal_table(spark, rows, "region_name", "island_group")
