"""Typed access to JSON message bodies through Spark's VARIANT type.

A body is parsed once by ``with_json_object``; each field is then read by
path.  A field keeps its value only when its JSON kind is the expected one,
so ``"user_id": "12"`` and ``"user_id": 12`` can be told apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_KIND = "BIGINT"
STRING_KIND = "STRING"


def with_json_object(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Add ``name``: the VARIANT of a text that is exactly one JSON object, else null.

    Spark's parser stops behind the first value and ignores the rest.  So the
    text is parsed as the first item of a list that ends with the text's hash:
    the hash is the second item only if nothing else follows the object.
    """
    mark = F.xxhash64(text)
    v = F.col(name)
    alone = F.try_variant_get(v, "$[1]", "bigint") == mark
    return (df.withColumn(name, F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]"))))
            .withColumn(name, F.when(alone, F.try_variant_get(v, "$[0]", "variant")))
            .withColumn(name, F.when(is_object(v), v)))


def field(v: Column, path: str) -> Column:
    """The sub-value at ``path`` as a VARIANT, null when absent."""
    return F.try_variant_get(v, path, "variant")


def kind_of(v: Column) -> Column:
    """Spark's schema string of a VARIANT value: BIGINT, STRING, OBJECT<...>..."""
    return F.schema_of_variant(v)


def is_number_kind(kind: Column) -> Column:
    return (kind == INTEGER_KIND) | (kind == "DOUBLE") | kind.startswith("DECIMAL")


def as_integer(sub: Column, to_type: str = "bigint") -> Column:
    """A VARIANT that is a JSON integer as a number; other kinds and out-of-range values give null."""
    return F.when(kind_of(sub) == INTEGER_KIND, F.try_variant_get(sub, "$", to_type))


def as_string(sub: Column) -> Column:
    """A VARIANT that is a JSON string as text; other kinds give null."""
    return F.when(kind_of(sub) == STRING_KIND, F.try_variant_get(sub, "$", "string"))


def integer_field(v: Column, path: str, to_type: str = "bigint") -> Column:
    """A JSON integer at ``path``; other kinds and out-of-range values give null."""
    return as_integer(field(v, path), to_type)


def string_field(v: Column, path: str) -> Column:
    """A JSON string at ``path``; other kinds give null."""
    return as_string(field(v, path))


def is_object(v: Column) -> Column:
    return F.coalesce(kind_of(v).startswith("OBJECT"), F.lit(False))


def json_kind(kind: Column, raw_text: Column) -> Column:
    """Name the JSON kind of a value from its VARIANT schema and raw text.

    VARIANT stores ``1.0`` as a decimal of scale 0, so a scale-0 decimal is an
    integer only when its text has no fraction or exponent.
    """
    return (
        F.when(kind == STRING_KIND, F.lit("string"))
        .when(kind == INTEGER_KIND, F.lit("integer"))
        .when(
            kind.rlike(r"^DECIMAL\(\d+,0\)$"),
            F.when(raw_text.rlike(r"^-?[0-9]+$"), F.lit("integer")).otherwise(F.lit("number")),
        )
        .when(kind.startswith("DECIMAL") | (kind == "DOUBLE") | (kind == "FLOAT"), F.lit("number"))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .when(kind.startswith("OBJECT"), F.lit("object"))
        .when(kind.startswith("ARRAY"), F.lit("array"))
        .when(kind == "VOID", F.lit("null"))
        .otherwise(F.lower(kind))
    )
