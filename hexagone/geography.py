"""French geography used by the reports.

Regions are the 2016 metropolitan regions, keyed by the first two characters of
a postal code (the département).  Corsica is only ``20``: ``2A``, ``2B``,
overseas (``97``) and abroad (``99``) codes have no region.
"""

# Département prefixes of each of the 13 metropolitan regions (2016 map).
REGION_PREFIXES = {
    "Île-de-France": ["75", "77", "78", "91", "92", "93", "94", "95"],
    "Auvergne-Rhône-Alpes": ["01", "03", "07", "15", "26", "38", "42", "43", "63", "69", "73", "74"],
    "Occitanie": ["09", "11", "12", "30", "31", "32", "34", "46", "48", "65", "66", "81", "82"],
    "Nouvelle-Aquitaine": ["16", "17", "19", "23", "24", "33", "40", "47", "64", "79", "86", "87"],
    "Hauts-de-France": ["02", "59", "60", "62", "80"],
    "Provence-Alpes-Côte d'Azur": ["04", "05", "06", "13", "83", "84"],
    "Grand Est": ["08", "10", "51", "52", "54", "55", "57", "67", "68", "88"],
    "Normandie": ["14", "27", "50", "61", "76"],
    "Pays de la Loire": ["44", "49", "53", "72", "85"],
    "Bretagne": ["22", "29", "35", "56"],
    "Centre-Val de Loire": ["18", "28", "36", "37", "41", "45"],
    "Bourgogne-Franche-Comté": ["21", "25", "39", "58", "70", "71", "89", "90"],
    "Corse": ["20"],
}

# The region filter value that means "no place filter".
ALL_REGIONS = "Toutes"

REGION_BY_PREFIX = {p: region for region, prefixes in REGION_PREFIXES.items() for p in prefixes}

REGIONS = list(REGION_PREFIXES)


def prefixes_of(region):
    """Two-digit prefixes of a region name; None means no filter.

    ``Toutes``, None or an unknown name select every place, as the dashboard's
    region picker does.
    """
    if region is None or region == ALL_REGIONS:
        return None
    return REGION_PREFIXES.get(region)
