"""JSON text <-> string maps, and the canonical text behind content fingerprints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from . import rules

STRING_MAP = MapType(StringType(), StringType())

_READ_OPTIONS = {"allowSingleQuotes": "false", "allowUnquotedFieldNames": "false"}

_JSON_WS = " \t\n\r"
# a string literal, or what stands between two of them
_STRING_OR_REST = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"]++'
# a number with a fraction or exponent and either 16 digits or more, or an exponent of three
_LONG_NUMBER = r"(?<![0-9.eE+-])-?(?=[0-9]++[.eE])(?=(?:[.]?[0-9]){16}|[0-9.]++[eE][+-]?[0-9]{3})[0-9]++(?:[.][0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
# what every text with such a number has somewhere; much quicker to look for
_LONG_NUMBER_HINT = r"[0-9.](?:[0-9.]{15}|[eE][+-]?[0-9]{3})"


def json_trimmed(text: Column) -> Column:
    """Text without leading and trailing JSON whitespace (space, tab, newline, carriage return)."""
    return F.ltrim(F.rtrim(text, F.lit(_JSON_WS)), F.lit(_JSON_WS))


def _decode(raw: Column, text: Column) -> Column:
    """Map rules on an already decoded ``map<string,string>`` (``raw`` should be a column reference)."""
    entries = F.map_entries(raw)
    # keep an entry only if no later entry repeats its key, and drop nulls
    last_wins = F.filter(
        entries,
        lambda e, i: e["value"].isNotNull()
        & ~F.exists(F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))), lambda x: x["key"] == e["key"]),
    )
    # the parser stops after the first object; as the only member of an array, nothing may follow it
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    whole_object = F.rtrim(text, F.lit(_JSON_WS)).endswith("}") & F.ltrim(text, F.lit(_JSON_WS)).startswith("{") & alone
    keys = F.map_keys(raw)
    unique_keys = F.size(F.array_distinct(keys)) == F.size(keys)
    # the common case (no repeated key) skips the quadratic last-wins filter
    decoded = F.when(unique_keys, F.map_filter(raw, lambda k, v: v.isNotNull())).otherwise(F.map_from_entries(last_wins))
    return F.when(raw.isNotNull() & whole_object, decoded)


def _string_map(text: Column) -> Column:
    """``text`` as a map of texts, with every digit of its numbers.

    The parser reads a number with a fraction or exponent as a double. Numbers
    that a double may not hold are quoted before and unquoted after, marked with
    the text's own digest, which no string inside the text can hold.
    """
    mark = F.md5(text)
    parts = F.regexp_extract_all(text, F.lit(_STRING_OR_REST), 0)
    quote = lambda part: F.when(part.startswith('"'), part).otherwise(F.regexp_replace(part, F.lit(_LONG_NUMBER), F.concat(F.lit('"'), mark, F.lit('$0"'))))
    read = lambda t: F.from_json(t, STRING_MAP, _READ_OPTIONS)
    unquote = lambda key, value: F.replace(F.regexp_replace(value, F.concat(F.lit('"'), mark, F.lit('([^"]*)"')), F.lit("$1")), mark, F.lit(""))
    return F.when(text.rlike(_LONG_NUMBER_HINT) & text.rlike(_LONG_NUMBER), F.transform_values(read(F.array_join(F.transform(parts, quote), "")), unquote)).otherwise(read(text))


def parse_object(text: Column) -> Column:
    """Decode JSON object text into ``map<string,string>``.

    String members keep their exact value, members whose value is ``null`` are
    dropped, numbers / booleans / nested values become compact JSON text, with
    all digits of long numbers, and when a key repeats, its last occurrence wins. Anything that is not a
    single JSON object (bad JSON, arrays, scalars, empty text, trailing junk)
    gives NULL. For whole tables prefer :func:`with_parsed_object`, which
    decodes each body once.
    """
    return _decode(_string_map(text), text)


def with_parsed_object(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out`` = ``parse_object(text)``, decoding each body exactly once.

    The decoded map sits in its own projection column; Spark does not inline
    an expensive expression that the next projection reads several times.
    """
    tmp = f"_{out}_decoded"
    d = df.withColumn(tmp, _string_map(F.col(text)))
    return d.withColumn(out, _decode(F.col(tmp), F.col(text))).drop(tmp)


def unreadable_reason(text: Column) -> Column:
    """Why a body gives no map: missing, invalid_json or not_object (NULL if readable)."""
    trimmed = F.trim(F.regexp_replace(text, r"^\s+|\s+$", ""))
    parsed_ok = F.try_parse_json(text).isNotNull()
    return (
        F.when(text.isNull() | (trimmed == ""), F.lit("missing"))
        .when(parse_object(text).isNotNull(), F.lit(None).cast("string"))
        .when(parsed_ok & ~json_trimmed(text).startswith("{"), F.lit("not_object"))
        .otherwise(F.lit("invalid_json"))
    )


def _escape_unit(u: Column) -> Column:
    """One UTF-16 code unit (4 upper-case hex digits) as Python's json.dumps writes it."""
    return (
        F.when(u == "0022", F.lit('\\"'))
        .when(u == "005C", F.lit("\\\\"))
        .when(u == "0008", F.lit("\\b"))
        .when(u == "000C", F.lit("\\f"))
        .when(u == "000A", F.lit("\\n"))
        .when(u == "000D", F.lit("\\r"))
        .when(u == "0009", F.lit("\\t"))
        .when((u >= "0020") & (u <= "007E"), F.chr(F.conv(u, 16, 10).cast("bigint")))
        .otherwise(F.concat(F.lit("\\u"), F.lower(u)))
    )


def ascii_json_string(s: Column) -> Column:
    """JSON string literal (with quotes) using ASCII-only escapes.

    Printable ASCII text takes a fast path of two replacements; anything else
    is walked as UTF-16 code units, so characters above U+FFFF come out as two
    escaped surrogates, exactly like Python's default ``json.dumps``.
    """
    fast = F.replace(F.replace(s, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
    units = F.regexp_extract_all(F.hex(F.encode(s, "UTF-16BE")), F.lit("(.{4})"), 1)
    slow = F.array_join(F.transform(units, _escape_unit), "")
    body = F.when(s.rlike(r"^[ -~]*\z"), fast).otherwise(slow)
    return F.concat(F.lit('"'), body, F.lit('"'))


def canonical_text(fields: Column, excluded=rules.FINGERPRINT_EXCLUDED_KEYS) -> Column:
    """Key-sorted JSON text of a string map, with Python's default separators."""
    kept = F.map_filter(fields, lambda k, v: ~k.isin(*excluded)) if excluded else fields
    entries = F.array_sort(F.map_entries(kept))
    members = F.transform(
        entries, lambda e: F.concat(ascii_json_string(e["key"]), F.lit(": "), ascii_json_string(e["value"]))
    )
    return F.concat(F.lit("{"), F.array_join(members, ", "), F.lit("}"))


def fingerprint(fields: Column, excluded=rules.FINGERPRINT_EXCLUDED_KEYS) -> Column:
    """Lower-case hex SHA-256 of the canonical text; NULL for a NULL map."""
    return F.when(fields.isNotNull(), F.sha2(canonical_text(fields, excluded), 256))