"""Column functions: time texts, window keys, measures and message codecs."""
from gridrev.functions.keys import window_key
from gridrev.functions.measures import delta_label, is_measured, nan_to_null, whole_units
from gridrev.functions.times import fetch_stamp, fetch_text, instant_text, parse_utc

__all__ = [
    "delta_label",
    "fetch_stamp",
    "fetch_text",
    "instant_text",
    "is_measured",
    "nan_to_null",
    "parse_utc",
    "whole_units",
    "window_key",
]
