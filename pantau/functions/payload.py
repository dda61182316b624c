"""JSON payload handling: encoding posts as messages and decoding messages into fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_json(*cols) -> Column:
    """Serialize columns as one JSON object, writing null fields as JSON null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def message_text(value) -> Column:
    """Message bytes as text (no validation)."""
    return _col(value).cast("string")


def is_utf8(value) -> Column:
    """Whether the message bytes are valid UTF-8."""
    return F.is_valid_utf8(message_text(value))


def is_json_value(text) -> Column:
    """Whether a text holds exactly one valid JSON value (object, array, scalar or null)."""
    text = _col(text)
    # Inside an object nothing may follow the value; inside an array it must be the only one.
    alone = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return alone & F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))


def decode_failure(value) -> Column:
    """Why a message cannot be decoded: ``empty``, ``not_utf8``, ``not_json``,
    ``not_object``; null when it holds a UTF-8 JSON object."""
    v = _col(value)
    text = message_text(v)
    return (
        F.when(v.isNull() | (F.octet_length(v) == 0), F.lit("empty"))
        .when(~is_utf8(v), F.lit("not_utf8"))
        .when(~is_json_value(text), F.lit("not_json"))
        .when(F.json_object_keys(text).isNull(), F.lit("not_object"))
    )


def parse_post(text) -> Column:
    """The post fields of a JSON payload as a struct (absent or mistyped fields null)."""
    return F.from_json(_col(text), schemas.POST)


def digits_to_long(c) -> Column:
    """An all-digit text as a 64-bit integer, else null."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast(T.LongType()))


def post_id(parsed) -> Column:
    """The post id of a parsed payload: its integer ``id``, else its all-digit ``id_str``."""
    p = _col(parsed)
    return F.coalesce(p["id"], digits_to_long(p["id_str"]))


def shown_id(value) -> Column:
    """The first post id that the bytes of a broken message show as an ``id_str``, if it fits 64 bits."""
    # One character for each byte, so that broken characters cannot hide what follows them.
    return digits_to_long(F.regexp_extract(F.decode(_col(value), "ISO-8859-1"), '"id_str" *: *"([0-9]+)"', 1))


def payload_fields(text) -> Column:
    """Top-level keys of a JSON object with their raw values (JSON null as null)."""
    return F.from_json(_col(text), T.MapType(T.StringType(), T.StringType()))


def field_text(variant, path: str) -> Column:
    """The value at ``path`` (key names joined by dots) as text: strings as they are, numbers and
    booleans as written in JSON; null where there is none, a list or an object."""
    names = (f'["{name}"]' if "'" in name else f"['{name}']" for name in path.split("."))
    place = "$" + "".join(names)
    found = F.try_variant_get(_col(variant), place, "variant")
    return F.when(~F.schema_of_variant(found).rlike("^(ARRAY|OBJECT|VOID)"), F.try_variant_get(_col(variant), place, "string"))
