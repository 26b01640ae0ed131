"""JSON messages as string maps.

A message is parsed once into ``map<string,string>``: strings come out unquoted,
numbers as their text, nested objects and arrays as JSON text and a JSON null
as NULL. Text that is not valid JSON (cut off, followed by junk, in single quotes)
gives a NULL map, which is how the jobs tell rejects apart. Valid JSON other than an
object, such as a number or an array, has no fields and gives an empty map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAP_SCHEMA = "map<string,string>"


STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(message: Column | str) -> Column:
    """Fields of a JSON text as a string map; NULL unless the whole text is valid JSON.

    Spark's parser stops after the first complete value. So the text is read as the first
    of two array elements, and whatever follows a value makes the array invalid.
    """
    text = F.col(message) if isinstance(message, str) else message

    def first_of_two(kind: str, second: str) -> Column:
        found = F.from_json(F.concat(F.lit("["), text, F.lit(f",{second}]")), f"array<{kind}>", STRICT)
        # the lambda keeps the parse from being repeated for each use of its result
        return F.get(F.filter(F.array(found), lambda elements: F.size(elements) == 2), F.lit(0))

    return F.coalesce(F.get(first_of_two(MAP_SCHEMA, "{}"), F.lit(0)),
                      F.when(first_of_two("string", "0").isNotNull(), F.from_json(F.lit("{}"), MAP_SCHEMA)))


def with_parsed(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add parsed columns computed exactly once per row.

    Filters on parsed fields would otherwise be pushed below the projection and
    re-evaluate the parse (and on a small input, below the spread over cores).
    Emitting the parsed values through a one-element ``inline`` makes them
    generator output, which filters cannot be pushed under.
    """
    packed = F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))
    return df.select("*", F.inline(packed))


def lower_keys_of(message: Column) -> Column:
    """The names of a JSON object's fields, lower-cased, in message order."""
    return F.map_keys(parse_object(F.lower(message)))


def fields_ci(message: Column, names: list[str], parsed: Column | None = None,
              lowered_keys: Column | None = None) -> Column:
    """Several fields of a JSON object at once, names matched without case.

    The text is parsed as written (for the values) and lower-cased (for the
    names); both parses list the entries in the same order, so a name's position
    among the lower-cased keys picks its value. ``array_position`` stays inside
    generated code, unlike a lambda over the entries. Returns a struct with each
    name's value (the first spelling wins) and a ``has_<name>`` flag that tells an
    absent field from a JSON null. ``parsed`` (from :func:`parse_object`) and
    ``lowered_keys`` (from :func:`lower_keys_of`) reuse parses made already.
    """
    values = F.map_values(parsed if parsed is not None else parse_object(message))
    keys = lowered_keys if lowered_keys is not None else lower_keys_of(message)
    cols = []
    flags = []
    for n in names:
        at = F.array_position(keys, F.lit(n))
        found = F.coalesce(at > 0, F.lit(False)) & (F.size(keys) == F.size(values))
        cols.append(F.when(found, F.try_element_at(values, at.cast("int"))).alias(n))
        flags.append(found.alias(f"has_{n}"))
    return F.struct(*cols, *flags)
