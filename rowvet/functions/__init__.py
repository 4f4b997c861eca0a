"""Column expressions used by the operators; all evaluate inside the JVM."""

from rowvet.functions.json import json_object_keys_strict, schema_message
from rowvet.functions.draws import uniform
from rowvet.functions.text import decode_utf8
from rowvet.functions.clock import utc_now_iso

__all__ = ["json_object_keys_strict", "schema_message", "uniform", "decode_utf8", "utc_now_iso"]
