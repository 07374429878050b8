"""Standard series names, codes and default values shared by all pipeline stages."""

UNKNOWN = "UNKNOWN"
GLOBAL_REGION = "GLOBAL"
DEFAULT_CURRENCY = "INDEX_POINTS"
DEFAULT_UNIT = "index_points"

# Maps the column headers of a published price sheet to commodity codes.
SERIES_CODES = {
    "Food Price Index": "FOOD_PRICE_INDEX",
    "Meat": "MEAT",
    "Dairy": "DAIRY",
    "Cereals": "CEREALS",
    "Oils": "OILS",
    "Sugar": "SUGAR",
}

# Raw records use uppercase series names.
COMMODITY_CODES = {name.upper(): code for name, code in SERIES_CODES.items()}

# The first series is a weighted sum of the others.
COMPOSITE_CODE, *COMPONENT_CODES = SERIES_CODES.values()
