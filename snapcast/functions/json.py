"""Reading semi-structured JSON with Spark's variant type.

A landed file is one JSON text. ``json_array`` parses it once into one variant an
element and keeps it only when the top level is an array; anything else (truncated
text, an object, a scalar, JSON null) becomes SQL NULL, so callers can route it to a
quarantine instead of failing the job. Fields are then read with ``variant_get``:
key lookup is case-sensitive, and a missing key or a JSON null gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as a number in a count column: optional sign, digits, optional
# fraction and exponent. Anything else ("n/a", "", " 12") is not a number.
NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# Only what the JSON standard allows.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# An ISO-8601 date-time, extended or basic; fraction and offset may be missing.
DATE_TIME_TEXT = (r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}([.,]\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
                  r"|^\d{8}T\d{4}(\d{2}([.,]\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$")

# The form that nearly all values have, which Spark reads as it is.
USUAL_DATE_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"

# schema_of_variant names of JSON number values.
NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _path(key: str) -> str:
    return f"$['{key}']"


def _whole_array(text: Column, element: str) -> Column:
    """JSON text read as an array of ``element``; NULL unless the text is one array and no more.

    The parser stops after the first value, so the text is put in an outer array and
    followed by its own hash: text after the array keeps the hash from being second.
    """
    mark = F.xxhash64(text)
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(",["), mark, F.lit("]]")), f"array<array<{element}>>", STRICT)

    def first(p: Column) -> Column:
        closed = F.get(F.get(p, F.lit(1)), F.lit(0)).cast("string") == mark.cast("string")
        return F.when((F.size(p) == 2) & closed, F.get(p, F.lit(0)))

    # As a lambda's argument, the parsed text is used several times but parsed once.
    return F.get(F.transform(F.array(pair), first), F.lit(0))


def json_array(text: Column | str) -> Column:
    """JSON text parsed to ``array<variant>``; NULL when it is not a JSON array.

    An empty array stays an empty array, so it yields no records but is a valid
    file. Each element is a variant of its own, so only elements are limited in size
    (128 MiB), not files.
    """
    return _whole_array(F.col(text) if isinstance(text, str) else text, "variant")


def json_elements(text: Column | str) -> Column:
    """Elements of a JSON array as ``struct<record: variant, text: string>``, the text being
    written much as in the file: ``1.0`` stays ``1.0``. NULL when it is not a JSON array."""
    text = F.col(text) if isinstance(text, str) else text

    def one(record: Column, own: Column) -> Column:
        # The reader takes the quotes off strings and gives no text for null.
        plain = own.isNull() | (F.schema_of_variant(record) == "STRING")
        return F.struct(record.alias("record"), F.when(plain, F.to_json(record)).otherwise(own).alias("text"))

    return F.zip_with(json_array(text), _whole_array(text, "string"), one)


def json_type(record: Column | str, key: str) -> Column:
    """Type name of a key's value (``STRING``, ``BIGINT``, ``DECIMAL(3,1)``,
    ``BOOLEAN``, ...); SQL NULL when the key is missing or its value is JSON null."""
    value = F.variant_get(record, _path(key), "variant")
    return F.when(~F.is_variant_null(value), F.schema_of_variant(value))


def text_field(record: Column | str, key: str) -> Column:
    """A key read as text. Strings keep every character; a JSON number becomes its
    decimal text; objects and arrays become compact JSON."""
    return F.try_variant_get(record, _path(key), "string")


def count_field(record: Column | str, key: str) -> Column:
    """A whole-number count: a JSON number or a numeric string, rounded half away
    from zero. Text that is not a number, booleans, objects and values out of the
    ``bigint`` range give NULL."""
    txt = F.try_variant_get(record, _path(key), "string")
    num = F.try_variant_get(record, _path(key), "decimal(38,18)")
    return F.when(txt.rlike(NUMBER_TEXT), F.round(num, 0).try_cast("bigint"))


def timestamp_field(record: Column | str, key: str) -> Column:
    """ISO-8601 text read as a UTC wall time (``timestamp_ntz``).

    An offset such as ``+02:00`` is applied, ``Z`` means UTC, and unreadable text
    gives NULL, as do a date or a time alone and values that aren't JSON strings.
    Relies on the session time zone being UTC (see ``session.configure``).
    """
    text = F.when(json_type(record, key) == F.lit("STRING"), text_field(record, key))
    return date_time(text).cast("timestamp_ntz")


def date_time(text: Column) -> Column:
    """A full ISO-8601 date-time as a timestamp; NULL for anything else."""
    return F.when(text.rlike(USUAL_DATE_TIME), F.try_to_timestamp(text)).otherwise(_any_date_time(text))


def _any_date_time(text: Column) -> Column:
    basic = F.regexp_replace(text, r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})?", "$1-$2-$3T$4:$5:$6")
    return F.when(text.rlike(DATE_TIME_TEXT), F.try_to_timestamp(F.regexp_replace(basic, r"([T ]\d{2}:\d{2}):?(?=[Z+-]|$)", "$1:00")))


def bool_field(record: Column | str, key: str) -> Column:
    """A JSON boolean; any other value (including the strings "true"/"false") is NULL."""
    return F.when(
        json_type(record, key) == F.lit("BOOLEAN"),
        F.try_variant_get(record, _path(key), "boolean"),
    )


def number_field_ok(record: Column | str, key: str) -> Column:
    """True when a present, non-null value is a JSON number or a string holding a
    decimal number; NULL when the key is missing or JSON null."""
    kind = json_type(record, key)
    txt = F.try_variant_get(record, _path(key), "string")
    is_number = kind.isin(*NUMBER_TYPES) | kind.startswith("DECIMAL")
    is_numeric_text = (kind == F.lit("STRING")) & txt.rlike(NUMBER_TEXT)
    return F.when(kind.isNotNull(), is_number | is_numeric_text)


def timestamp_text_ok(record: Column | str, key: str) -> Column:
    """True when a present, non-null value is a string holding an ISO-8601 date-time;
    NULL when the key is missing or JSON null."""
    kind = json_type(record, key)
    parsed = date_time(text_field(record, key))
    return F.when(kind.isNotNull(), (kind == F.lit("STRING")) & parsed.isNotNull())


# Readers by kind, for ``extract_fields`` specs.
READERS = {
    "text": text_field,
    "count": count_field,
    "timestamp": timestamp_field,
    "boolean": bool_field,
}


def extract_fields(record: Column | str, spec: dict[str, tuple[str, str]]) -> list[Column]:
    """Typed projection with renames: ``{column: (json_key, kind)}``, kind being
    ``text``, ``count``, ``timestamp`` or ``boolean``."""
    return [READERS[kind](record, key).alias(name) for name, (key, kind) in spec.items()]
