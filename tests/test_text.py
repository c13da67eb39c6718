"""Canonicalisation of states, crops, units, seasons, zones, varieties, amounts and years."""

import pytest
from pyspark.sql import functions as F

from fieldbook.functions import text as T


def _apply(spark, fn, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_canonical_state(spark):
    cases = {
        "  UTTAR PRADESH  ": ("Uttar Pradesh", True),
        "Orissa": ("Odisha", True),
        "NCT of Delhi": ("Delhi", True),
        "J&K": ("Jammu and Kashmir", True),
        "Jammu": ("Jammu and Kashmir", True),
        "Daman and Diu": ("Dadra and Nagar Haveli and Daman and Diu", True),
        "  West   Bengal ": ("West Bengal", True),
        "West Bengal": ("West Bengal", True),
        "Zzz": ("Zzz", False),
        "": ("", False),
        "-": ("", False),
        "_": ("", False),
        None: ("", False),
        "tamilnadu": ("Tamilnadu", False),
        "J & K": ("Jammu and Kashmir", True),
        "-Kerala_": ("Kerala", True),
        "atlantis east": ("Atlantis East", False),
    }
    got = _apply(spark, lambda c: F.struct(T.canonical_state(c), T.is_known_state(c)), list(cases))
    assert [tuple(g) for g in got] == list(cases.values())


def test_canonical_crop_and_group(spark):
    cases = {
        "Paddy": ("Rice", "Cereals"),
        "Corn": ("Maize", "Cereals"),
        "  quinoa ": ("Quinoa", "Other"),
        "": ("", "Unknown"),
        None: ("", "Unknown"),
        "\tSugar  Cane ": ("Sugarcane", "Cash Crops"),
        "tur": ("Tur", "Pulses"),
        "soybean": ("Soybean", "Oilseeds"),
        "onion": ("Onion", "Vegetables"),
    }
    def fn(c):
        canon = T.canonical_crop(c)
        return F.struct(canon, T.crop_group(canon))
    got = _apply(spark, fn, list(cases))
    assert [tuple(g) for g in got] == list(cases.values())


def test_units(spark):
    cases = {
        "Quintal": ("Quintals", 1.0), "quintals": ("Quintals", 1.0), "Qtl": ("Quintals", 1.0),
        "t": ("Tons", 20.0), "Tonne": ("Tons", 20.0), "TONNES": ("Tons", 20.0),
        "  tons  ": ("Tons", 20.0), "Metric Tonnes": ("Tons", 20.0), "metric_tons": ("Tons", 20.0),
        "": ("Unknown", 1.0), None: ("Unknown", 1.0), "n/a": ("Unknown", 1.0),
        "bushel": ("Bushel", 1.0), "kg": ("Kg", 0.02), "Bales": ("Bales", 3.4),
        "bundle": ("Bundle", 2.0), "kilo-gram": ("Kilo-Gram", 1.0),
    }
    def fn(c):
        u = T.canonical_unit(c)
        return F.struct(u, T.quintal_factor(u))
    got = _apply(spark, fn, list(cases))
    assert [tuple(g) for g in got] == list(cases.values())


def test_parse_season(spark):
    cases = {
        "Kharif 2020": ("Kharif", "Medium"),
        "Rice (Kharif)": ("Kharif", "Medium"),
        "Zaid": ("Zaid", "Short"),
        "Summer": ("Zaid", "Short"),
        "Whole Year": ("Whole Year", "Long"),
        "Rabi (winter)": ("Rabi", "Long"),
        "Monsoon Special": ("Other", "Medium"),
        None: ("Unknown", "Medium"),
        "  ": ("Unknown", "Medium"),
        "whole_year": ("Whole Year", "Long"),
        "Kharif long duration": ("Kharif", "Long"),
        "Short": ("Kharif", "Short"),
        "medium duration": ("Rabi", "Medium"),
        "RABI": ("Rabi", "Medium"),
    }
    got = _apply(spark, T.parse_season, list(cases))
    assert [tuple(g) for g in got] == list(cases.values())


def test_zones(spark):
    cases = {
        "Mandal - Ludhiana": ("Mandal - Ludhiana", "Mandal", "Ludhiana"),
        "Mandal – Ludhiana": ("Mandal - Ludhiana", "Mandal", "Ludhiana"),
        "Mandal—Ludhiana": ("Mandal - Ludhiana", "Mandal", "Ludhiana"),
        "Village - Rampur Kalan": ("Village - Rampur Kalan", "Village", "Rampur Kalan"),
        "State - Punjab": ("State - Punjab", "State", "Punjab"),
        "Punjab": ("State - Punjab", "State", "Punjab"),
        "District - Anand": ("Mandal - Anand", "Mandal", "Anand"),
        "mandal - erukund": ("Mandal - Erukund", "Mandal", "Erukund"),
        "Chilapalgarh Mandal": ("Mandal - Chilapalgarh", "Mandal", "Chilapalgarh"),
        "Block: Kheda": ("Mandal - Kheda", "Mandal", "Kheda"),
        "Mandal / Sonpur": ("Mandal - Sonpur", "Mandal", "Sonpur"),
        "\tMandal - Orehabikheda": ("Mandal - Orehabikheda", "Mandal", "Orehabikheda"),
        None: ("Unknown", "State", "Unknown"),
        "": ("Unknown", "State", "Unknown"),
        "ravi block": ("Mandal - Ravi", "Mandal", "Ravi"),
    }
    df = spark.createDataFrame([(v,) for v in cases], "v string")
    got = T.with_zone(df, "v", "c", "s", "n").select("c", "s", "n").collect()
    assert [tuple(r) for r in got] == list(cases.values())


def test_classify_variety(spark):
    cases = {
        "Pusa Basmati 1121": "Basmati", "Cotton Hybrid 548": "Hybrid", "Local Desi": "Desi",
        "HD-2967": "HD Series", "IR-64": "IR Series", "LRA-516": "LRA", "": "Unknown",
        None: "Unknown", "Bharat": "Hybrid", "Kaveri Gold": "Named Variety", "XYZ 1": "Other",
    }
    assert _apply(spark, T.classify_variety, list(cases)) == list(cases.values())


def test_parse_amount(spark):
    cases = {
        "1,200.50": (1200.5, False), "Rs. 12,000": (12000.0, False), "abc": (None, True),
        "₹12,000": (12000.0, False), "INR 12000": (12000.0, False),
        "rupees 12000": (12000.0, False), "Rs.-500": (-500.0, False), "*": (None, False),
        "n/a": (None, False), "1.2.3": (None, True), None: (None, False), "  7 ": (7.0, False),
        "1e3": (1000.0, False), "#N/A": (None, False), "NaN": (None, False), "1d": (None, True),
        "-12": (-12.0, False),
    }
    got = _apply(spark, lambda c: F.struct(T.parse_amount(c), T.amount_is_failure(c)), list(cases))
    assert [tuple(g) for g in got] == list(cases.values())


def test_parse_year(spark):
    cases = {"2009": 2009, "2009-10": 2009, "Kharif 2009": 2009, "FY 2011": 2011,
             "1700": 2007, "": 2007, None: 2007, " 2012 ": 2012, "n/a": 2007}
    assert _apply(spark, T.parse_year, list(cases)) == list(cases.values())


def test_py_title(spark):
    cases = {"hello world": "Hello World", "nagar-haveli": "Nagar-Haveli", "2nd road": "2Nd Road", "": ""}
    assert _apply(spark, T.py_title, list(cases)) == list(cases.values())


def test_header_key():
    assert T.header_key("Recommended-Zone") == "recommended zone"
    assert T.header_key("  Crop_Name ") == "crop name"
