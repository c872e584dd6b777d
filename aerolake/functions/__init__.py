"""Column functions: pure Column -> Column builders that stay inside whole-stage codegen."""

from aerolake.functions.csvline import split_csv_line
from aerolake.functions.instants import parse_instant, utc_date
from aerolake.functions.jsonpages import json_array_elements, weather_record

__all__ = ["split_csv_line", "parse_instant", "utc_date", "json_array_elements", "weather_record"]
