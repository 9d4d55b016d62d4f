"""Parse and serialize schemaless JSON payloads. Malformed input returns null instead of raising.

Values are read as strings: JSON strings are unquoted, and other values keep their JSON form.
"""

import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from biotally.functions.arrays import let
from biotally.functions.text import scrub_text

_JSON_OBJECT_TYPE = "map<string,string>"

# Matches the start of any non-string value read as text. Actual strings may also match.
_NON_STRING_PATTERN = r'\A(?:true\z|false\z|[-\d\[{"])'
_NON_STRING_NON_INTEGER_PATTERN = r'\A(?:true\z|false\z|-?\d++\.|[\[{"])'

# A random token, so that no payload can spoof the envelope it is wrapped in for parsing.
_SENTINEL = uuid.uuid4().hex

# Group 2 captures the next unsupported number outside a string: NaN or an infinity, which fail to
# parse once lowercased, or a number of 1,000 or more characters, which Spark's parser rejects.
_UNSUPPORTED_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\dNI-]++|[-+.\deE]{1,999}+(?![-+.\deEI]))*+)'
    r"(NaN|-?Infinity|-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+)(?!\s*+:)"
)

# Maps the Unicode escapes for A-O, P-Z and the Kelvin sign to their lowercase equivalents.
_ESCAPED_CAPITALS = {"004(?=[1-9a-f])": "006", "005(?=[0-9a])": "007", "212a": "006b"}
_ESCAPED_SIGMA = json.dumps("Σ").strip('"')

# Collision-free markers: valid JSON never contains the first, and no lowercased key equals the second.
_WRAPPER_MARK, WRAPPED = "\x01", "WRAPPED RECORD"

# Only tagged strings can start with this character.
_STRING_TAG = "~"


def _string_struct_schema(keys: Iterable[str]) -> str:
    quoted_keys = ("`" + key.replace("`", "``") + "`" for key in dict.fromkeys(keys))
    return "struct<" + ", ".join(f"{key}: string" for key in quoted_keys) + ">"


def _field_name(key: str) -> str:
    """Escape uppercase letters in the key, because Spark field names are case-insensitive."""
    return "".join(
        f"^{char}" if char.isupper() or char == "^" else char for char in key
    )


def _quote_unsupported_numbers(text: Column) -> Column:
    """Quote numbers the parser would reject. This is lossless, since values are read as strings."""
    return F.regexp_replace(text, _UNSUPPORTED_NUMBER_PATTERN, '$1"$2"')


def _may_hold_long_number(text: Column) -> Column:
    return (F.octet_length(text) > 1000) & text.rlike(r"\d{300}")


def _quote_long_numbers(text: Column) -> Column:
    return F.when(
        _may_hold_long_number(text), _quote_unsupported_numbers(text)
    ).otherwise(text)


def _parse_complete_json(
    text: Column, data_type: str, key: str = "", single_quotes: bool = False
) -> Column:
    """Return an array with the parsed value first, or null unless all of ``text`` fits ``data_type``.

    ``from_json`` ignores trailing content and may return partial results for malformed input. To
    detect this, the text is wrapped in an array followed by an end marker, which must be parsed as
    the second element. The marker is an object with ``key``, so a struct type must include that key.
    """
    end_marker = json.dumps({key: _SENTINEL})
    prefix = F.lit(f'{{"{_SENTINEL}":[')
    suffix = F.lit(f",{end_marker}]}}")
    parsed = F.from_json(
        F.concat(prefix, _quote_long_numbers(text), suffix),
        f"`{_SENTINEL}` array<{data_type}>, fault string",
        {
            "allowSingleQuotes": str(single_quotes).lower(),
            "columnNameOfCorruptRecord": "fault",
        },
    )

    def unwrap_if_valid(envelope: Column) -> Column:
        values = envelope[_SENTINEL]
        has_end_marker = F.get(values, 1).cast("string").contains(_SENTINEL)
        return F.when(has_end_marker & envelope["fault"].isNull(), values)

    return let(parsed, unwrap_if_valid)


def decode_payload(payload: Column) -> Column:
    """Decode the payload as UTF-8, or return null if it is invalid."""
    return F.try_validate_utf8(payload.cast("string"))


def encode_json(record: Column) -> Column:
    """Serialize a struct or map as UTF-8 JSON, including null fields."""
    return F.to_json(record, {"ignoreNullFields": "false"}).cast("binary")


def is_valid_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value of any type. A bare NaN is accepted."""
    return _parse_complete_json(text, "string").isNotNull()


def is_object(text: Column) -> Column:
    """Check whether the text is exactly one JSON object, without materializing its values."""
    return F.get(
        _parse_complete_json(text, _string_struct_schema([_SENTINEL]), _SENTINEL), 0
    ).isNotNull()


def parse_exact_keys(
    text: Column, keys: Sequence[str], single_quotes: bool = False
) -> Column:
    """Parse case-sensitive ``keys`` into a struct, or return null if the text is not a JSON object.

    Use ``member`` to access the values. For duplicate keys, the last value is used.
    """
    parsed = F.get(
        _parse_complete_json(text, _string_struct_schema(keys), keys[0], single_quotes),
        0,
    )
    return parsed.cast(_string_struct_schema(map(_field_name, keys)))


def member(parsed: Column, key: str) -> Column:
    """Return a value from a ``parse_exact_keys`` result, or null if the key is absent."""
    return parsed[_field_name(key)]


def parse_object(text: Column) -> Column:
    """Parse a JSON object into a map; null for any other input. ``parse_exact_keys`` is faster."""
    return F.get(_parse_complete_json(text, _JSON_OBJECT_TYPE), 0)


def distinct_entries(members: Column) -> Column:
    """Return map entries as ``(key, value)`` structs, deduplicated by key, keeping the last value."""
    keys = F.array_distinct(F.map_keys(members))
    entries = F.map_entries(members)
    deduplicated = F.transform(
        keys,
        lambda key: F.element_at(
            F.filter(entries, lambda entry: entry["key"] == key), -1
        ),
    )
    return F.when(F.size(keys) == F.size(members), entries).otherwise(deduplicated)


def _lowercase_json(text: Column, wrapper_key: str) -> Column:
    """Lowercase valid JSON, renaming the exact ``wrapper_key`` to ``WRAPPED`` if it holds an object.

    Most inputs only need ``lower``, and a quick scan detects those that need the slow path. That
    path preserves capital sigma, whose lowercase form depends on adjacent characters that must be
    decoded first.
    """
    hex_codes = [f"{ord(char):04x}" for char in wrapper_key]
    wrapper_pattern = "".join(rf"(?:\x{{{code}}}|\\u(?i:{code}))" for code in hex_codes)
    normalized = F.regexp_replace(
        text, rf'"{wrapper_pattern}"(?=\s*+:\s*+\{{)', f'"{_WRAPPER_MARK}"'
    )
    normalized = F.lower(
        F.replace(
            _quote_unsupported_numbers(normalized), F.lit("Σ"), F.lit(_ESCAPED_SIGMA)
        )
    )
    for upper, lower in _ESCAPED_CAPITALS.items():
        normalized = F.regexp_replace(
            normalized, rf"(\\(?<!\\\\)(?:\\\\)*+u){upper}", f"$1{lower}"
        )
    normalized = F.replace(normalized, F.lit(_WRAPPER_MARK), F.lit(WRAPPED))

    escapes = "|".join([*_ESCAPED_CAPITALS, *hex_codes])
    needs_slow_path = (
        text.rlike(rf"[\\NIΣ](?:u(?i:{escapes})|aN|nfinity|(?<=Σ))")
        | text.contains(f'"{wrapper_key}"')
        | _may_hold_long_number(text)
    )
    return F.when(needs_slow_path, normalized).otherwise(F.lower(text))


def parse_case_insensitive(
    text: Column, keys: Iterable[str], wrapper_key: str
) -> Column:
    """Parse a valid JSON object into a struct of lowercase ``keys``, matched case-insensitively.

    The ``WRAPPED`` field holds the same keys from the object under the case-sensitive
    ``wrapper_key``. If keys differ only in case, the last value is used. Lowercasing the text and
    parsing it once is several times faster than searching its keys. Values are intentionally
    lowercased too.
    """
    schema = StructType.fromDDL(_string_struct_schema(keys))
    return F.from_json(
        _lowercase_json(text, wrapper_key),
        StructType([*schema, StructField(WRAPPED, schema)]),
    )


def resolve_alias(candidates: Sequence[Column]) -> Column:
    """Apply ``scrub_text`` to the candidates and return the first non-null result."""
    first = F.coalesce(*candidates)
    usable = F.array_compact(F.transform(F.array(*candidates), scrub_text))
    # Fast path: the first non-null value is almost always usable, which avoids the array scan.
    return F.coalesce(scrub_text(first), F.when(first.isNotNull(), F.get(usable, 0)))


def tag_strings(text: Column) -> Column:
    """Prefix every JSON string, including keys, with a tag that ``untag`` removes.

    ``"true"`` and ``true`` are identical when read as strings. Tagging first distinguishes them.
    """
    return F.regexp_replace(
        text, r'"([^"\\]*+(?:\\.[^"\\]*+)*+"?)', f'"{_STRING_TAG}$1'
    )


def untag(tagged: Column) -> Column:
    """Strip the tag from a parsed value, or return null if it was not a JSON string."""
    return F.when(tagged.startswith(_STRING_TAG), F.substr(tagged, F.lit(2)))


def _get_tagged_value(text: Column, key: str) -> Column:
    tagged_key = _STRING_TAG + key
    tagged = _quote_long_numbers(tag_strings(text))
    return F.from_json(tagged, _string_struct_schema([tagged_key]))[tagged_key]


def get_string_member(
    text: Column, parsed: Column, key: str, or_integer: bool = False
) -> Column:
    """Like ``member``, but return null unless the value is a JSON string or, if allowed, an integer.

    ``text`` is reparsed only in the rare case that the value's type is ambiguous.
    """
    value = member(parsed, key)
    is_ambiguous = value.rlike(
        _NON_STRING_NON_INTEGER_PATTERN if or_integer else _NON_STRING_PATTERN
    )
    return F.when(is_ambiguous, untag(_get_tagged_value(text, key))).otherwise(value)
