"""Strict JSON documents, and the types of JSON values held as VARIANT.

A document is checked and split with streaming parses of its text, so its
size is bounded only by what a string can hold; only the elements of a list
become VARIANT values.  Three states are kept apart: an absent key (SQL
NULL), a JSON ``null`` (a variant null) and a value.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A marker appended after the document; it is only found at the second
# array position when the document is exactly one complete JSON value.
_SENTINEL = "~end-of-document-marker-5f2c~"

# Strict syntax, and texts of any length.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxStringLen": str(2**31 - 1)}


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), 0)


def document_type(text: Column) -> Column:
    """Type of the one strict JSON value that the text holds; NULL if it holds none or more.

    One of object, array, string, number, boolean or null.  Spark's parser
    stops after the first value and ignores what follows, so the text is
    wrapped as ``[<text>, "<marker>"]``: the wrapped form only parses to two
    elements ending in the marker when the text is one complete value
    (surrounding white space allowed).  Empty text, NaN, single quotes,
    comments and truncated documents all give NULL.
    """
    wrapped = F.concat(F.lit("["), text, F.lit('\n,"' + _SENTINEL + '"]'))
    ok = once(F.from_json(wrapped, "array<string>", _STRICT),
              lambda items: (F.array_size(items) == 2) & (F.get(items, 1) == F.lit(_SENTINEL)))
    first = F.regexp_extract(text, r"^[ \t\n\r]*([^ \t\n\r])", 1)
    return F.when(ok, F.when(first == "{", "object").when(first == "[", "array").when(first == '"', "string")
                  .when(first.isin("t", "f"), "boolean").when(first == "n", "null").otherwise("number"))


def has_key(text: Column, key: str) -> Column:
    """Whether the text is a JSON object with this key, whatever its value."""
    return F.coalesce(F.array_contains(F.json_object_keys(text), key), F.lit(False))


def list_under(text: Column, key: str, element: str = "string") -> Column:
    """The elements of the list that a JSON object holds under ``key``, as ``array<element>``.

    NULL when the text is no object or the value is absent, null or no list.
    The last value of a repeated key counts.  Elements as ``string`` may have
    any size; a ``variant`` may not exceed Spark's limit of 128 MB, see
    :func:`variants_under`.
    """
    items = F.from_json(text, f"`{key}` array<{element}>", _STRICT)[key]
    # A later value that is no list leaves the earlier list in place.
    times = F.array_size(F.filter(F.json_object_keys(text), lambda k: k == F.lit(key)))
    last = F.from_json(text, f"`{key}` string", _STRICT)[key]
    return F.when((times == 1) | last.startswith("["), items)


def variants_under(text: Column, key: str) -> Column:
    """:func:`list_under` with variant elements.

    A single element over Spark's limit for one variant fails the query with
    a message that says so, since reading the list as absent would lose it.
    """
    too_large = F.raise_error(F.lit(f"an element of '{key}' exceeds the 128 MB that Spark allows one variant"))
    return once(list_under(text, key, "variant"), lambda items: F.when(items.isNotNull(), items).when(
        list_under(text, key).isNotNull(), too_large))


def is_object(v: Column) -> Column:
    """True when the variant holds a JSON object.

    A cast to the empty struct succeeds exactly for objects and copies
    nothing, unlike ``schema_of_variant``, which walks the whole value.
    """
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def kind(v: Column) -> Column:
    """JSON type of a variant: object, array, string, number, boolean or null.

    NULL when the value is absent (SQL NULL).  Containers are recognised by
    cheap casts; only scalars go through ``schema_of_variant``.
    """
    sch = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(is_object(v), "object")
            .when(as_array(v).isNotNull(), "array")
            .when(sch == "STRING", "string")
            .when(sch == "BOOLEAN", "boolean")
            .when(sch == "VOID", "null")
            .otherwise("number"))


def field(v: Column, key: str) -> Column:
    """Member ``key`` of a JSON object as a variant (SQL NULL when absent)."""
    return F.try_variant_get(v, "$['" + key + "']", "variant")


def as_array(v: Column) -> Column:
    """The elements of a JSON array as ``array<variant>``; NULL for other values."""
    return F.try_variant_get(v, "$", "array<variant>")


def as_string(v: Column) -> Column:
    """The text of a JSON string; NULL for every other type (no coercion)."""
    return F.when(kind(v) == "string", F.try_variant_get(v, "$", "string"))


def is_falsy(v: Column) -> Column:
    """Python-style falsiness: absent, null, false, 0, '', [] or {}."""
    k = kind(v)
    return (v.isNull()
            | (k == "null")
            | ((k == "boolean") & ~F.try_variant_get(v, "$", "boolean"))
            | ((k == "number") & (F.try_variant_get(v, "$", "double") == 0))
            | ((k == "string") & (F.try_variant_get(v, "$", "string") == ""))
            | ((k == "array") & (F.array_size(as_array(v)) == 0))
            | ((k == "object") & (F.schema_of_variant(v) == "OBJECT<>")))


def typed(v: Column) -> Column:
    """A variant paired with its type name: ``struct(v, t)``, ``t`` from ``schema_of_variant``.

    Computing the type once and passing the pair on keeps later
    expressions small; use it for values that are normally scalars or short
    lists (walking a large object is proportional to its size).
    """
    return F.struct(v.alias("v"), F.schema_of_variant(v).alias("t"))


_NUMERIC = ["BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT"]


def typed_string(x: Column) -> Column:
    """Text of a typed JSON string; NULL for any other type (no coercion)."""
    return F.when(x["t"] == "STRING", F.try_variant_get(x["v"], "$", "string"))


def typed_falsy(x: Column) -> Column:
    """Python-style falsiness of a typed value: absent, null, false, 0, '', [] or {}."""
    v, t = x["v"], x["t"]
    numeric = t.isin(*_NUMERIC) | t.startswith("DECIMAL")
    return (v.isNull()
            | (t == "VOID")
            | ((t == "BOOLEAN") & ~F.try_variant_get(v, "$", "boolean"))
            | (numeric & (F.try_variant_get(v, "$", "double") == 0))
            | ((t == "STRING") & (F.try_variant_get(v, "$", "string") == ""))
            | (t.startswith("ARRAY") & (F.array_size(as_array(v)) == 0))
            | (t == "OBJECT<>"))
