"""Reading members of JSON text through Spark's VARIANT type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_json_object(text: Column) -> Column:
    """VARIANT of ``text`` when it is a JSON object, else null.

    Unparseable text, empty text, JSON that is not an object (an array, a
    string, a number), an object with a repeated member and anything after the
    object all give null.
    """
    opens_object = F.ltrim(text, F.lit(" \t\n\r")).startswith("{")
    # The parser stops after the first value. As the only item of an array, the
    # object must be followed by the array's end; text that ends the array
    # itself can't also stand as a member's value.
    items = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    alone = F.variant_get(items, "$[1]", "variant").isNull()
    closes_array = text.rlike(r"\}\s*\]")
    as_member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.when(opens_object & alone & (~closes_array | as_member), F.variant_get(items, "$[0]", "variant"))


def json_member(obj: Column, name: str) -> Column:
    """The member ``name`` of a VARIANT object as VARIANT (null when absent)."""
    return F.variant_get(obj, f"$.{name}", "variant")


def json_member_type(obj: Column, name: str) -> Column:
    """The JSON type of member ``name`` (``STRING``, ``BIGINT``, ``VOID`` for null, ...).

    Null when the member is absent.
    """
    return F.schema_of_variant(json_member(obj, name))


def json_text_member(obj: Column, name: str) -> Column:
    """Member ``name`` when it is a JSON string, else null."""
    member = json_member(obj, name)
    return F.when(F.schema_of_variant(member) == "STRING",
                  F.try_variant_get(member, "$", "string"))
