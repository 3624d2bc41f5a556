"""Column expressions for JSON payloads whose field names and number formats vary.

Payloads are parsed once into a ``map<string,string>``: JSON strings keep
their exact text, numbers and nested values keep their JSON text, JSON null
becomes null, and anything that is not a JSON object (truncated text, arrays,
bare values) becomes a null map.  Fields are then looked up either exactly
or ignoring case, and numbers are read from numbers or numeric text.  All of
it runs in the JVM; no Python runs per row.

``parse_object`` parses each payload once and lower-cases its field names
once, so a row costs one parse and one key pass however many fields are
read and however many filters test them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAYLOAD_MAP = T.MapType(T.StringType(), T.StringType())


def json_object(col: Column | str) -> Column:
    """Parse JSON object text into a string map; null when not an object."""
    return F.from_json(col, PAYLOAD_MAP)


def lower_keys(obj: Column) -> Column:
    """The object's field names lower-cased, in payload order."""
    return F.transform(F.map_keys(obj), lambda k: F.lower(k))


def parse_object(df: DataFrame, column: str = "payload", name: str = "_obj") -> DataFrame:
    """``df`` plus the object parsed from ``column`` as ``name`` and its
    lower-cased field names as ``name + "_keys"``.

    The parse runs inside a one-row ``inline`` generator.  Filters on fields
    read from the object (say ``id IS NOT NULL``) are then evaluated above
    the generator; over a plain projection the optimizer would push them
    below it and parse the text again for each filter.
    """
    parsed = df.select("*", F.inline(F.array(F.struct(json_object(F.col(column)).alias(name)))))
    return parsed.withColumn(name + "_keys", lower_keys(F.col(name)))


def field(obj: Column, name: str, ignore_case: bool = False, keys: Column | None = None
          ) -> Column:
    """Value text of field ``name``; with ``ignore_case`` the first field whose
    lower-cased name equals ``name`` (given in lower case).  ``keys`` is the
    object's lower-cased names when already computed (see ``parse_object``)."""
    if not ignore_case:
        return F.try_element_at(obj, F.lit(name))
    keys = keys if keys is not None else lower_keys(obj)
    pos = F.array_position(keys, F.lit(name)).cast("int")
    return F.when(pos > 0, F.element_at(F.map_values(obj), pos))


def has_field(obj: Column, name: str, ignore_case: bool = False, keys: Column | None = None
              ) -> Column:
    """True when the object has field ``name`` (even if its value is null)."""
    if not ignore_case:
        return F.array_contains(F.map_keys(obj), F.lit(name))
    keys = keys if keys is not None else lower_keys(obj)
    return F.array_contains(keys, F.lit(name))


def as_double(text: Column) -> Column:
    """A number or numeric text as double; anything else null."""
    return text.try_cast("double")


def as_bigint(text: Column) -> Column:
    """A number or numeric text as bigint; fractional numbers truncate."""
    return F.coalesce(text.try_cast("bigint"), text.try_cast("double").try_cast("bigint"))


def is_number(text: Column) -> Column:
    """True when the text reads as a number."""
    return as_double(text).isNotNull()


def typed_bar_fields(obj: Column, ignore_case: bool = True, prefix: str = "",
                     keys: Column | None = None) -> list[Column]:
    """The eight bar columns read from a parsed payload, typed."""
    out = []
    for name in ("id", "ticker", "date"):
        out.append(field(obj, name, ignore_case, keys).alias(prefix + name))
    for name in ("open", "high", "low", "close"):
        out.append(as_double(field(obj, name, ignore_case, keys)).alias(prefix + name))
    out.append(as_bigint(field(obj, "volume", ignore_case, keys)).alias(prefix + "volume"))
    return out
