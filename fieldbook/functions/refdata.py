"""Reference dictionaries of the crop panel.

Every table here is a fixed business rule (spellings, unit factors, season
calendar, price catalogue). They are small and bounded, so they are applied as
literal map expressions inside projections: no join and no shuffle is needed
to enrich a row, whatever the size of the data.
"""

from __future__ import annotations

# Canonical panel columns and the five a source must provide.
CANONICAL_COLUMNS = (
    "crop", "variety", "state", "quantity", "production",
    "season", "unit", "cost", "recommended_zone", "year",
)
REQUIRED_COLUMNS = ("crop", "state", "quantity", "production", "cost")
TEXT_COLUMNS = ("crop", "variety", "state", "season", "unit", "recommended_zone")

# Header synonyms: normalised header key -> canonical column.
COLUMN_SYNONYMS = {
    "crop": "crop",
    "crop name": "crop",
    "cropname": "crop",
    "commodity": "crop",
    "variety": "variety",
    "varieties": "variety",
    "variety name": "variety",
    "cultivar": "variety",
    "hybrid": "variety",
    "state": "state",
    "state name": "state",
    "statename": "state",
    "states": "state",
    "quantity": "quantity",
    "area": "quantity",
    "area hectares": "quantity",
    "cultivated area": "quantity",
    "cultivation quantity": "quantity",
    "area cultivated": "quantity",
    "extent": "quantity",
    "production": "production",
    "yield": "production",
    "production quintals": "production",
    "output": "production",
    "total production": "production",
    "season": "season",
    "seasons": "season",
    "season duration": "season",
    "duration": "season",
    "crop season": "season",
    "unit": "unit",
    "units": "unit",
    "unit of measurement": "unit",
    "production unit": "unit",
    "cost": "cost",
    "cost of cultivation": "cost",
    "cultivation cost": "cost",
    "total cost": "cost",
    "cost inr": "cost",
    "cost rs": "cost",
    "total cost of cultivation and production": "cost",
    "recommended zone": "recommended_zone",
    "recommendedzone": "recommended_zone",
    "zone": "recommended_zone",
    "zones": "recommended_zone",
    "mandal": "recommended_zone",
    "village": "recommended_zone",
    "district": "recommended_zone",
    "recommendation zone": "recommended_zone",
    "year": "year",
    "crop year": "year",
    "cropyear": "year",
    "yr": "year",
    "year of cultivation": "year",
}

# State and union territory spellings: lookup key -> canonical name.
STATE_ALIASES = {
    "andhra pradesh": "Andhra Pradesh",
    "andhra": "Andhra Pradesh",
    "ap": "Andhra Pradesh",
    "arunachal pradesh": "Arunachal Pradesh",
    "arunachal": "Arunachal Pradesh",
    "assam": "Assam",
    "bihar": "Bihar",
    "chhattisgarh": "Chhattisgarh",
    "chhattishgarh": "Chhattisgarh",
    "chhattisgharh": "Chhattisgarh",
    "chandigarh": "Chandigarh",
    "dadra and nagar haveli": "Dadra and Nagar Haveli and Daman and Diu",
    "dadra and nagar haveli and daman and diu": "Dadra and Nagar Haveli and Daman and Diu",
    "daman and diu": "Dadra and Nagar Haveli and Daman and Diu",
    "daman": "Dadra and Nagar Haveli and Daman and Diu",
    "diu": "Dadra and Nagar Haveli and Daman and Diu",
    "delhi": "Delhi",
    "nct of delhi": "Delhi",
    "nct delhi": "Delhi",
    "new delhi": "Delhi",
    "national capital territory of delhi": "Delhi",
    "goa": "Goa",
    "gujarat": "Gujarat",
    "haryana": "Haryana",
    "himachal pradesh": "Himachal Pradesh",
    "himachal": "Himachal Pradesh",
    "jammu": "Jammu and Kashmir",
    "jammu and kashmir": "Jammu and Kashmir",
    "jammu & kashmir": "Jammu and Kashmir",
    "j&k": "Jammu and Kashmir",
    "jammu kashmir": "Jammu and Kashmir",
    "jharkhand": "Jharkhand",
    "karnataka": "Karnataka",
    "kerala": "Kerala",
    "ladakh": "Ladakh",
    "lakshadweep": "Lakshadweep",
    "lakshadweep islands": "Lakshadweep",
    "madhya pradesh": "Madhya Pradesh",
    "maharashtra": "Maharashtra",
    "manipur": "Manipur",
    "meghalaya": "Meghalaya",
    "mizoram": "Mizoram",
    "nagaland": "Nagaland",
    "odisha": "Odisha",
    "orissa": "Odisha",
    "pondicherry": "Puducherry",
    "puducherry": "Puducherry",
    "punjab": "Punjab",
    "rajasthan": "Rajasthan",
    "sikkim": "Sikkim",
    "tamil nadu": "Tamil Nadu",
    "telangana": "Telangana",
    "tripura": "Tripura",
    "uttar pradesh": "Uttar Pradesh",
    "uttarakhand": "Uttarakhand",
    "uttaranchal": "Uttarakhand",
    "west bengal": "West Bengal",
    "bengal": "West Bengal",
    "andaman and nicobar islands": "Andaman and Nicobar Islands",
    "andaman & nicobar islands": "Andaman and Nicobar Islands",
    "andaman and nicobar": "Andaman and Nicobar Islands",
}

# Crop spellings: lookup key -> canonical crop (aliases and the 16 crops).
CROP_ALIASES = {
    "rice": "Rice",
    "paddy": "Rice",
    "wheat": "Wheat",
    "barley": "Wheat",
    "maize": "Maize",
    "corn": "Maize",
    "cotton": "Cotton",
    "sugarcane": "Sugarcane",
    "sugar cane": "Sugarcane",
    "groundnut": "Groundnut",
    "ground nut": "Groundnut",
    "peanut": "Groundnut",
    "soybean": "Soybean",
    "soya bean": "Soybean",
    "soyabean": "Soybean",
    "gram": "Gram",
    "chana": "Gram",
    "chickpea": "Gram",
    "tur": "Tur",
    "arhar": "Tur",
    "pigeonpea": "Tur",
    "urad": "Urad",
    "black gram": "Urad",
    "rapeseed": "Rapeseed",
    "mustard": "Mustard",
    "onion": "Onion",
    "potato": "Potato",
    "jute": "Jute",
    "millets": "Millets",
    "millet": "Millets",
    "bajra": "Millets",
    "pearl millet": "Millets",
    "jowar": "Millets",
    "sorghum": "Millets",
    "ragi": "Millets",
    "finger millet": "Millets",
}

# Commodity group of each canonical crop.
CROP_GROUP = {
    "Rice": "Cereals",
    "Wheat": "Cereals",
    "Maize": "Cereals",
    "Millets": "Cereals",
    "Jute": "Cash Crops",
    "Cotton": "Cash Crops",
    "Sugarcane": "Cash Crops",
    "Groundnut": "Oilseeds",
    "Soybean": "Oilseeds",
    "Rapeseed": "Oilseeds",
    "Mustard": "Oilseeds",
    "Tur": "Pulses",
    "Urad": "Pulses",
    "Gram": "Pulses",
    "Onion": "Vegetables",
    "Potato": "Vegetables",
}

# Customary growing seasons of each crop, in calendar order.
CROP_SEASON_AFFINITY = {
    "Rice": ("Kharif",),
    "Maize": ("Kharif", "Rabi"),
    "Jute": ("Kharif",),
    "Cotton": ("Kharif",),
    "Groundnut": ("Kharif",),
    "Soybean": ("Kharif",),
    "Millets": ("Kharif", "Rabi"),
    "Tur": ("Kharif",),
    "Urad": ("Kharif", "Rabi"),
    "Wheat": ("Rabi",),
    "Gram": ("Rabi",),
    "Rapeseed": ("Rabi",),
    "Mustard": ("Rabi",),
    "Sugarcane": ("Whole Year",),
    "Onion": ("Rabi", "Zaid"),
    "Potato": ("Rabi",),
}

# Indicative farm-gate prices, INR per quintal (an assumption, not an official series).
INDICATIVE_PRICE_PER_QUINTAL = {
    "Rice": 2300.0,
    "Wheat": 2275.0,
    "Maize": 2225.0,
    "Millets": 2600.0,
    "Cotton": 7710.0,
    "Jute": 3000.0,
    "Sugarcane": 340.0,
    "Groundnut": 6783.0,
    "Soybean": 5328.0,
    "Rapeseed": 5950.0,
    "Mustard": 5950.0,
    "Tur": 7000.0,
    "Urad": 6400.0,
    "Gram": 5875.0,
    "Onion": 1600.0,
    "Potato": 1180.0,
}

# Price vintage: prices are modern; years of the panel window scale them down
# linearly from PRICE_VINTAGE_FLOOR at YEAR_MIN to 1.0 at YEAR_MAX.
YEAR_MIN = 2001
YEAR_MAX = 2014
PRICE_VINTAGE_FLOOR = 0.45
# Fallback crop year for unparseable text: midpoint of the window, truncated.
YEAR_FALLBACK = (YEAR_MIN + YEAR_MAX) // 2

# A quintal is 50 kg here, so a tonne is 20 quintals.
QUINTALS_PER_TONNE = 20.0

# Unit spelling (lower-cased) -> multiplier converting one unit into quintals.
UNIT_TO_QUINTAL_FACTOR = {
    "quintal": 1.0,
    "quintals": 1.0,
    "qtl": 1.0,
    "qtl.": 1.0,
    "kilogram": 0.02,
    "kg": 0.02,
    "kgs": 0.02,
    "ton": 20.0,
    "tons": 20.0,
    "tonne": 20.0,
    "tonnes": 20.0,
    "t": 20.0,
    "mt": 20.0,
    "metric ton": 20.0,
    "metric tons": 20.0,
    "metric tonne": 20.0,
    "metric tonnes": 20.0,
    "bale": 3.4,
    "bales": 3.4,
    "bundle": 2.0,
    "bundles": 2.0,
}

# Unit keys read as "no unit", as a mass in tonnes, and as quintals.
MISSING_UNIT_TOKENS = (
    "", "na", "n/a", "nan", "none", "null", "-", "--", "unknown",
    "<na>", "<nan>", "#n/a", "#na", "n.a.",
)
MASS_UNIT_TOKENS = (
    "ton", "tons", "tonne", "tonnes", "t", "mt", "metric ton",
    "metric tons", "metric tonne", "metric tonnes",
)
COUNT_UNIT_TOKENS = ("quintal", "quintals", "qtl", "qtl.")

# Season text (lower-cased) -> (season name, season duration).
SEASON_LOOKUP = {
    "kharif": ("Kharif", "Medium"),
    "swarna": ("Kharif", "Medium"),
    "kharif (swarna)": ("Kharif", "Medium"),
    "rabi": ("Rabi", "Medium"),
    "rabi (winter)": ("Rabi", "Long"),
    "winter": ("Rabi", "Long"),
    "autumn": ("Rabi", "Medium"),
    "zaid": ("Zaid", "Short"),
    "summer": ("Zaid", "Short"),
    "zayad": ("Zaid", "Short"),
    "kharif (long)": ("Kharif", "Long"),
    "whole year": ("Whole Year", "Long"),
    "whole year crop": ("Whole Year", "Long"),
    "annual": ("Whole Year", "Long"),
    "short": ("Kharif", "Short"),
    "medium": ("Rabi", "Medium"),
    "long": ("Kharif", "Long"),
}
# Season words searched inside longer text, in this order, and their season.
SEASON_TOKENS = (
    ("whole year", "Whole Year"),
    ("kharif", "Kharif"),
    ("rabi", "Rabi"),
    ("zaid", "Zaid"),
    ("zayad", "Zaid"),
    ("summer", "Zaid"),
    ("winter", "Rabi"),
    ("autumn", "Rabi"),
    ("annual", "Whole Year"),
)
DURATION_TOKENS = ("short", "medium", "long")

# Variety classes: the first class with a substring present wins.
VARIETY_PATTERNS = (
    ("Basmati", ("basmati",)),
    ("Hybrid", ("hybrid", "hk", "bh", "cotton hybrid")),
    ("Swarna", ("swarna",)),
    ("Desi", ("desi", "local", "indigenous", "traditional", "native")),
    ("Improved", ("improved", "released", "variety", "vb", "sb", "pb", "mb")),
    ("IR Series", ("ir-", "ir ", "ir64", "ir 64")),
    ("HD Series", ("hd ", "hd-", "hd2")),
    ("LRA", ("lra",)),
)
# Recorded cultivar names; a variety containing one is a "Named Variety".
RECORDED_VARIETIES = (
    "Pusa", "Loka", "Sharbati", "Kalinga", "Ganga", "Sarada", "Swarna",
    "Basmati", "Sonar", "Mahima", "Samba", "Vijay", "Pragati", "Sujata",
    "Shakti", "Kaveri", "Indus", "Jaya", "Samba Mahsuri", "Birmapuri",
    "Mallika", "Saras", "Haryana", "Laddu", "Amol", "Kohinoor",
)

# Zone separators, tried in this order, and scope words.
ZONE_SEPARATORS = (" - ", "–", "—", ": ", "/", " | ")
ZONE_HEAD_SCOPES = (("mandal", "Mandal"), ("village", "Village"), ("state", "State"))
ZONE_TOKEN_SCOPES = (
    ("mandal", "Mandal"), ("village", "Village"),
    ("district", "Mandal"), ("block", "Mandal"),
)

# Cell values a delivered return uses for "no value" (exact match).
CELL_NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "null", "NULL", "None", "NaN", "nan",
    "-NaN", "-nan", "#N/A", "#NA", "<NA>", "-", "--", "*",
)
# Numeric text (trimmed, lower-cased) that means "missing" or "suppressed".
AMOUNT_MISSING_TOKENS = (
    "", "-", "--", "---", "na", "n/a", "n.a.", "nan", "null", "none",
    "nil", "not available", "notavailable", "unknown", "?", "#n/a", "#na",
)
AMOUNT_SUPPRESSED_TOKENS = ("*", "**", "***")

# Scoring of candidate groups.
SCORE_WEIGHTS = {"efficiency": 0.5, "cost": 0.3, "reliability": 0.2}
RECENCY_HALF_LIFE_YEARS = 6.0
LOW_CONFIDENCE_MIN_ROWS = 30
LOW_CONFIDENCE_MIN_YEARS = 3
LOW_CONFIDENCE_PENALTY = 0.5

# Robust outlier rule.
OUTLIER_Z_THRESHOLD = 12.0
OUTLIER_RATIO = 25.0
MAD_SCALE = 0.6745


def catalogue_median_price() -> float:
    """Median of the price catalogue, the price of a crop it does not list."""
    values = sorted(INDICATIVE_PRICE_PER_QUINTAL.values())
    mid = len(values) // 2
    if len(values) % 2:
        return values[mid]
    return (values[mid - 1] + values[mid]) / 2.0
