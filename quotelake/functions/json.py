"""Column functions for message values and snapshot bodies.

All of them are built-in Spark expressions (JVM side, no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.schemas import QUOTE, QUOTE_NAMES

_CORRUPT = "_corrupt_record"
_PARSE_OPTIONS = {"columnNameOfCorruptRecord": _CORRUPT}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_text(value: Column | str) -> Column:
    """Message bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def json_object_map(text: Column | str) -> Column:
    """Top-level fields of a JSON object as ``map<string,string>``; null if the text is not one.

    Nested values keep their JSON text; a repeated name keeps its last value;
    NaN and Infinity literals are accepted.
    """
    return F.from_json(_col(text), "map<string,string>")


def is_json_object(text: Column | str) -> Column:
    return json_object_map(text).isNotNull()


def parse_quote(text: Column | str, extra: tuple[tuple[str, T.DataType], ...] = ()) -> Column:
    """Decode message text into the fixed seven-field quote, permissively.

    * null, empty or unparsable text, or JSON that is not an object -> null quote;
    * a missing or JSON-null field -> null field;
    * a wrongly typed field (``"1.5"`` or ``"NaN"`` for a price) -> that field null, the rest kept;
    * integers widen to double; NaN / Infinity literals are kept;
    * a number or object given for a string field -> its JSON text;
    * names are case-sensitive, unknown names ignored, a repeated name keeps its last value;
    * ``last_updated``: ISO-8601 text honouring an offset, zone-less text in the
      session zone (UTC), a bare number as epoch seconds, anything else null.

    The object check parses a second time only for the few records the quote
    parse flags as corrupt, so clean records are parsed once.

    ``extra`` adds more top-level fields as ``(name, DataType)``, decoded by
    the same rules in the same parse. Inside DataFrame jobs use
    ``quotelake.operators.decode.with_quote``, which guarantees a single parse.
    """
    text = _col(text)
    return quote_from_raw(parse_raw(text, extra), text, extra)


def quote_schema(extra: tuple[tuple[str, T.DataType], ...] = ()) -> tuple[T.StructType, T.StructType]:
    """(parse schema with the corrupt-record column, decoded quote type)."""
    extra_fields = [T.StructField(n, t, True) for n, t in extra]
    out_type = T.StructType(list(QUOTE.fields) + extra_fields)
    # Times are read as text: the parser's own rules take "10:00" for a time of today.
    raw_fields = [T.StructField(f.name, T.StringType()) if f.dataType == T.TimestampType() else f for f in out_type.fields]
    schema = T.StructType(raw_fields + [T.StructField(_CORRUPT, T.StringType(), True)])
    return schema, out_type


def parse_raw(text: Column | str, extra: tuple[tuple[str, T.DataType], ...] = ()) -> Column:
    """The one ``from_json`` call of the decoding: fields plus the corrupt-record flag."""
    schema, _ = quote_schema(extra)
    return F.from_json(_col(text), schema, _PARSE_OPTIONS)


def _is_quoted(text: Column, name: str) -> Column:
    """Whether the last value given for ``name`` in the message is a JSON string; for text that strict parsers reject."""
    field = rf'"{name}"\s*:\s*'
    return text.rlike(rf'(?s){field}"(?!.*{field})')


def _time(raw: Column, text: Column, name: str) -> Column:
    """The field ``name`` as a timestamp; ``raw`` is its value as text, ``text`` the whole message."""
    with_seconds = F.regexp_replace(raw, r"^(\s*[0-9-]{10}[T ]\d\d:\d\d)(?!:)", "$1:00")
    strict = F.try_parse_json(text)
    kind = F.schema_of_variant(F.try_variant_get(strict, f"$.{name}", "variant"))
    quoted = F.when(strict.isNull(), _is_quoted(text, name)).otherwise(F.coalesce(kind, F.lit("")) == "STRING")
    seconds = raw.try_cast("decimal(30,6)")
    return F.when(
        raw.rlike(r"^\s*\d{4}-\d\d-\d\d"), F.coalesce(raw.try_cast("timestamp"), with_seconds.try_cast("timestamp"))
    ).when(
        # Digits alone may also be a JSON string, which is not a time.
        raw.rlike(r"^-?[0-9.]+(E-?[0-9]+)?$") & ~quoted,
        F.timestamp_micros((seconds * 1_000_000).try_cast("long")),
    )


def _number(value: Column, text: Column, name: str) -> Column:
    """``value`` unless it was text such as "NaN": strict JSON has no literals for such numbers."""
    odd = F.isnan(value) | (F.abs(value) == float("inf"))
    literal = F.try_parse_json(text).isNull() & ~_is_quoted(text, name)
    return F.when(value.isNull() | ~odd, value).when(literal, value)


def quote_from_raw(raw: Column, text: Column, extra: tuple[tuple[str, T.DataType], ...] = ()) -> Column:
    """The decoded quote from ``parse_raw``'s result (see ``parse_quote`` for the rules).

    Only records flagged corrupt are parsed again, to tell a wrongly typed field
    inside a JSON object (kept) from text that is not a JSON object (null quote).
    """
    _, out_type = quote_schema(extra)
    read = {T.TimestampType(): lambda n: _time(raw[n], text, n), T.DoubleType(): lambda n: _number(raw[n], text, n)}
    quote = F.struct(*[read.get(f.dataType, lambda n: raw[n])(f.name).alias(f.name) for f in out_type.fields])
    return (
        F.when(raw.isNull(), F.lit(None).cast(out_type))
        .when(raw[_CORRUPT].isNull(), quote)
        .when(is_json_object(text), quote)
        .otherwise(F.lit(None).cast(out_type))
    )


def in_brackets(body: Column | str) -> Column:
    """``body`` in brackets of its own: an array followed by anything is then no longer one element."""
    return F.concat(F.lit("["), _col(body), F.lit("]"))


def items_of(whole: Column, strict: Column) -> Column:
    """The elements of a body from its text ``in_brackets`` and ``strict``, that text parsed (see ``json_array_items``)."""
    one = F.size(F.try_variant_get(strict, "$", "array<variant>")) == 1
    items = F.transform(F.try_variant_get(strict, "$[0]", "array<variant>"), lambda item: F.to_json(item))
    lenient = F.from_json(whole, "array<array<string>>")
    return F.when(strict.isNotNull(), F.when(one, items)).when(
        F.size(lenient) == 1, F.transform(F.get(lenient, F.lit(0)), lambda item: F.coalesce(item, F.lit("null")))
    )


def json_array_items(body: Column | str) -> Column:
    """Top-level elements of a JSON array as JSON text each; null if ``body`` is not an array.

    Bodies that are not strict JSON (NaN literals, repeated names) are split by a
    lenient parser, which writes NaN as text and strips the quotes of elements that
    are strings. Inside DataFrame jobs use ``quotelake.operators.produce.with_items``,
    which parses each body once.
    """
    whole = in_brackets(body)
    return items_of(whole, F.try_parse_json(whole))


def item_is_object(item: Column | str) -> Column:
    """Whether a snapshot element (as produced by ``json_array_items``) is a JSON object."""
    item = _col(item)
    kind = F.schema_of_variant(F.try_parse_json(item))
    return F.coalesce(
        kind.startswith("OBJECT"),
        F.ltrim(item).startswith("{") & is_json_object(item),
        F.lit(False),
    )


def item_string_id(item: Column | str) -> Column:
    """The element's ``id`` when it is a JSON string; null when missing, null or another type."""
    item = _col(item)
    v = F.try_parse_json(item)
    id_kind = F.schema_of_variant(F.try_variant_get(v, "$.id", "variant"))
    strict = F.when(id_kind == "STRING", F.try_variant_get(v, "$.id", "string"))
    lenient = F.from_json(item, "struct<id:string>")["id"]
    return F.when(v.isNotNull(), strict).otherwise(lenient)
