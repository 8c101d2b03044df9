"""Column expressions for landed JSON lines: blank and object tests, JSON types, typed fields.

Payloads are parsed once into Spark's VARIANT type and every field is read from it, so parsing
stays on the JVM inside whole-stage code generation. A line is a JSON object only when the whole
text is one object: Spark's parser would accept trailing text, so the text is parsed as the only
item of a list.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() sees it, so blank-line and blank-key tests agree with it.
WHITE = r"[\s\p{Z}\x1c-\x1f\x85]"
JSON_WHITE = " \t\n\r"

FINAL_STATUSES = ("SUCCEEDED", "FAILED", "CANCELED")


def is_blank(text: Column) -> Column:
    """True for an empty or all-white-space line."""
    return text.rlike(rf"^{WHITE}*$")


def json_value(text: Column) -> Column:
    """The line parsed as VARIANT, or NULL when it is not one complete JSON object."""
    bare = F.btrim(text, F.lit(JSON_WHITE))
    items = F.variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    # A condition beside the value would parse the line a second time; the filter tests what it has.
    single = F.filter(F.array(items), lambda found: F.size(found) == 1)
    return F.when(bare.startswith("{") & bare.endswith("}"), F.get(F.get(single, 0), 0))


def is_object(v: Column) -> Column:
    """Whether a line is a JSON object, given what :func:`json_value` made of it."""
    return v.isNotNull()


def top_fields(v: Column, names: Iterable[str]) -> Column:
    """Struct of an object's top-level fields as VARIANT, all found in one pass over the object."""
    return F.variant_get(v, "$", "struct<" + ", ".join(f"`{name.replace('`', '``')}`: variant" for name in names) + ">")


def _path(name: str | None) -> str:
    return "$" if name is None else "$['" + name.replace("'", "\\'") + "']"


def field_type(v: Column, name: str | None = None) -> Column:
    """Spark's type name of a top-level field (VOID for JSON null, NULL when absent); without a name, of the value itself."""
    return F.schema_of_variant(F.variant_get(v, _path(name), "variant"))


def json_type(type_name: Column) -> Column:
    """Map a variant type name to the JSON type: string, number, boolean, null, object, array."""
    return (
        F.when(type_name == "STRING", "string")
        .when(type_name == "BOOLEAN", "boolean")
        .when(type_name == "VOID", "null")
        .when(type_name.startswith("OBJECT"), "object")
        .when(type_name.startswith("ARRAY"), "array")
        .when(type_name.isNotNull(), "number")
    )


def string_field(v: Column, name: str | None = None) -> Column:
    return F.when(field_type(v, name) == "STRING", F.variant_get(v, _path(name), "string"))


def integer_field(v: Column, name: str | None = None, digits_text: bool = False) -> Column:
    """A JSON integer as BIGINT; with ``digits_text`` also a string of decimal digits."""
    kind = field_type(v, name)
    as_int = F.when(kind == "BIGINT", F.variant_get(v, _path(name), "bigint"))
    if not digits_text:
        return as_int
    text = F.variant_get(v, _path(name), "string")
    return F.coalesce(
        as_int, F.when((kind == "STRING") & text.rlike("^[0-9]+$"), text.try_cast("bigint"))
    )


def event_time_field(v: Column, name: str | None = None) -> Column:
    """ISO-8601 text ending in 'Z' or '+00:00', 'YYYY-MM-DD HH:MM:SS' as UTC, or epoch millis."""
    kind = field_type(v, name)
    text = F.variant_get(v, _path(name), "string")
    iso = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|\+00:00)$"
    plain = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
    from_text = (
        F.when(text.rlike(iso), text.try_cast("timestamp"))
        .when(text.rlike(plain), F.concat(F.regexp_replace(text, " ", "T"), F.lit("Z")).try_cast("timestamp"))
    )
    from_millis = F.timestamp_millis(F.variant_get(v, _path(name), "bigint"))
    return F.when(kind == "STRING", from_text).when(kind == "BIGINT", from_millis)


def clean_status(status: Column) -> Column:
    """Status trimmed of white space and upper-cased."""
    return F.upper(F.regexp_replace(status, rf"^{WHITE}+|{WHITE}+$", ""))


def utc_day(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds as DOUBLE, exact to the microsecond."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)
