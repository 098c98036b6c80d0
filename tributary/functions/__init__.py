"""Column expressions shared by the jobs; all run inside Spark's generated code."""

from tributary.functions.text import split_like_java
from tributary.functions.codec import (
    bytes_to_long, coerce_int, instant_text, is_utc_instant_text, long_to_bytes,
    parse_utc_instant, truncate_to_millis)
from tributary.functions.json import json_member, json_member_type, parse_json_object

__all__ = [
    "split_like_java", "bytes_to_long", "coerce_int", "instant_text",
    "is_utc_instant_text", "long_to_bytes", "parse_utc_instant", "truncate_to_millis",
    "json_member", "json_member_type", "parse_json_object",
]
