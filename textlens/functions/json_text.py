"""Values as readable JSON text: a space after each comma and colon, everything but plain ASCII escaped."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, MapType, NumericType, StructType

_SHORT_ESCAPES = {'"': r"\"", "\\": r"\\", "\n": r"\n", "\r": r"\r", "\t": r"\t", "\b": r"\b", "\f": r"\f"}


def _escaped(char: Column) -> Column:
    # UTF-16 gives characters beyond U+FFFF as the two surrogates that JSON asks for.
    units = F.lower(F.hex(F.encode(char, "UTF-16BE")))
    found = F.when(char.rlike(r"^[ !#-\[\]-~]$"), char)
    for plain, escape in _SHORT_ESCAPES.items():
        found = found.when(char == plain, F.lit(escape))
    return found.otherwise(F.regexp_replace(units, "(....)", r"\\u$1"))


def _string(value: Column, most: int | None) -> Column:
    cut = value if most is None else F.substring(value, 1, most)
    chars = F.filter(F.split(cut, ""), lambda char: char != "")
    return F.concat(F.lit('"'), F.array_join(F.transform(chars, _escaped), ""), F.lit('"'))


def json_text(value: Column, kind: DataType, most: int | None = None) -> Column:
    """``value``, of type ``kind``, as JSON text; struct fields in schema order, map entries by key.

    With ``most``, only the first ``most`` characters of the text are sure to be right, and
    long strings are cut before they are escaped.
    """

    def entry(name: Column, inner: Column, inner_kind: DataType) -> Column:
        return F.concat(name, F.lit(": "), json_text(inner, inner_kind, most))

    if isinstance(kind, StructType):
        parts = [entry(_string(F.lit(field.name), None), value[field.name], field.dataType) for field in kind]
        text = F.when(value.isNotNull(), F.concat(F.lit("{"), F.concat_ws(", ", *parts), F.lit("}")))
    elif isinstance(kind, MapType):
        entries = F.transform(
            F.array_sort(F.map_keys(value)), lambda key: entry(_string(key.cast("string"), most), value[key], kind.valueType)
        )
        text = F.concat(F.lit("{"), F.array_join(entries, ", "), F.lit("}"))
    elif isinstance(kind, ArrayType):
        elements = F.transform(value, lambda element: json_text(element, kind.elementType, most))
        text = F.concat(F.lit("["), F.array_join(elements, ", "), F.lit("]"))
    elif isinstance(kind, (NumericType, BooleanType)):
        text = value.cast("string")
    else:
        text = _string(value.cast("string"), most)
    return F.coalesce(text, F.lit("null"))
