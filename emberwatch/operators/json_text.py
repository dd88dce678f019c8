"""Strict, lossless JSON parsing with a single ``from_json`` call per document.

The input is rewritten to work around four limitations of ``from_json``:

- It ignores trailing content after the first value. The input is wrapped in an array that ends with
  an unguessable sentinel, and is a single value if and only if that array parses as a pair.
- It reformats numbers and nested values, and cannot copy deeply nested ones. Both are quoted so
  they are preserved verbatim. Nested values are validated in a copy that the parser only scans.
- It rejects very long keys. Such a key is moved into the value of a synthetic member.
- It returns the same text for the string ``"[1]"`` and the array ``[1]``. Where the difference
  matters the JSON is *tagged*: every string, including keys, is prefixed with a letter so that a
  value's first character identifies its type.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwatch.operators.frames import with_column_once

STRING_TAG = "s"

_LIST, _END, _SKIMMED, _LONG_KEY, _ITS_VALUE = (
    f"m{uuid.uuid4().hex[:15]}" for _ in range(5)
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
}
_MAX_KEY_LENGTH = 20_000

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_STRING_CONTENT = r'"((?:[^"\\]++|\\.)*+"?)'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_UP_TO_NUMBER = rf'\G((?:[^"0-9-]++|{_STRING})*+)({_NUMBER})(?!\s*+:)'
_SHORT_KEY_OR_VALUE = rf'{_STRING}(?!\s*+:)|"(?>[^"\\]|\\.){{0,{_MAX_KEY_LENGTH}}}+"'
_UP_TO_LONG_KEY = rf'\G((?:[^"]++|{_SHORT_KEY_OR_VALUE})*+)({_STRING})'
_BRACKET_OR_CONTENT = rf'(?s)[\[\]{{}}]|(?:[^"\[\]{{}}]++|{_STRING})++|.++'


def with_json_validity(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Add a boolean column indicating whether ``text`` is a single valid JSON value of any type."""
    is_valid = _is_pair() & _parsed_element(1).contains(_END)
    return _with_parsed_json(df, text, "string", name, is_valid.eqNullSafe(True))


def with_json_object(
    df: DataFrame, name: str, text: Column, keys: Sequence[str]
) -> DataFrame:
    """Add a struct of the given top-level keys as strings; null unless ``text`` is one object.

    Strings are unquoted and other values stay as JSON text. Duplicate keys use the last value.
    """
    fields_ddl = ", ".join(f"`{key}`: string" for key in (*keys, _END))
    return _with_parsed_json(
        df,
        text,
        f"struct<{fields_ddl}>",
        name,
        F.when(_is_object(), _parsed_element(0)),
    )


def with_json_members(
    df: DataFrame, name: str, text: Column, max_depth: int = 1
) -> DataFrame:
    """Like ``with_json_object`` for unknown keys: add all tagged ``keys`` and ``values``, in order.

    Values nested up to ``max_depth`` can be parsed further with ``tagged_elements`` and
    ``tagged_members``. Deeper values are preserved verbatim.
    """
    keys = F.map_keys(_parsed_element(0))
    values = F.map_values(_parsed_element(0))

    def drop_synthetic_members(entries: Column) -> Column:
        return F.filter(entries, lambda _, index: F.get(keys, index) != _LONG_KEY)

    def restore_key(key: Column, index: Column) -> Column:
        return F.when(key == _ITS_VALUE, F.get(values, index - 1)).otherwise(key)

    restored = F.struct(
        drop_synthetic_members(F.transform(keys, restore_key)).alias("keys"),
        drop_synthetic_members(values).alias("values"),
    )
    unchanged = F.struct(keys.alias("keys"), values.alias("values"))
    members = F.when(F.array_contains(keys, _LONG_KEY), restored).otherwise(unchanged)
    result = F.when(_is_object(), members)
    return _with_parsed_json(
        df, text, "map<string, string>", name, result, max_depth, _tag_strings
    )


def tagged_member(members: Column, key: str) -> Column:
    """Return the last value for ``key`` in the result of ``with_json_members``."""
    position_from_end = F.array_position(
        F.reverse(members["keys"]), STRING_TAG + key
    ).cast("int")
    return F.when(
        position_from_end > 0, F.element_at(members["values"], -position_from_end)
    )


def untag(value: Column) -> Column:
    """Strip the string tag, if any, from a tagged JSON key or value."""
    return F.when(value.startswith(STRING_TAG), F.substr(value, F.lit(2))).otherwise(
        value
    )


def type_letter(value: Column) -> Column:
    """Return the one-character type code of a tagged JSON value, for use with ``type_name``."""
    first_char = F.substring(value, 1, 1)
    return F.when(first_char.between("-", "9"), "0").otherwise(first_char)


def type_name(type_code: Column) -> Column:
    """Map a type code from ``type_letter`` to its JSON type name."""
    return (
        F.when(type_code.isNull(), "null")
        .when(type_code == STRING_TAG, "string")
        .when(type_code == "{", "object")
        .when(type_code == "[", "array")
        .when(type_code == "0", "number")
        .when(type_code.isin("t", "f"), "boolean")
    )


def tagged_elements(value: Column) -> Column:
    """Parse a tagged JSON value into its elements; null unless it is an array."""
    return F.from_json(
        F.when(value.startswith("["), value), "array<string>", _STRICT_JSON_OPTIONS
    )


def tagged_members(value: Column, keys: Sequence[str]) -> Column:
    """Parse the given keys of a tagged JSON value into a struct; null unless it is an object."""
    tagged_ddl = ", ".join(f"`{STRING_TAG}{key}`: string" for key in keys)
    untagged_ddl = ", ".join(f"`{key}`: string" for key in keys)
    members = F.from_json(
        F.when(value.startswith("{"), value),
        f"struct<{tagged_ddl}>",
        _STRICT_JSON_OPTIONS,
    )
    return members.cast(f"struct<{untagged_ddl}>")


def _with_parsed_json(
    df: DataFrame,
    text: Column,
    element_type: str,
    name: str,
    result: Column,
    max_depth: int = 1,
    preprocess: Callable[[Column], Column] = lambda segment: segment,
) -> DataFrame:
    def rewrite_segment(segment: Column, index: Column) -> Column:
        json_array = F.to_json(F.array(segment))
        quoted = F.substring(json_array, 2, F.length(json_array) - 2)
        with_quoted_numbers = F.regexp_replace(
            preprocess(segment), _UP_TO_NUMBER, '$1"$2"'
        )
        return F.when(index % 2 == 1, quoted).otherwise(with_quoted_numbers)

    validation_copy = F.concat(
        F.lit(f'"{_SKIMMED}":'), F.array_join("_json", ""), F.lit(",")
    )
    wrapped_json = F.concat(
        F.lit("{"),
        F.when(F.size("_json") > 1, validation_copy).otherwise(""),
        F.lit(f'"{_LIST}":['),
        F.array_join(F.transform("_json", rewrite_segment), ""),
        F.lit(f',{{"{_END}":""}}]}}'),
    )
    with_short_keys = F.regexp_replace(
        "_json", _UP_TO_LONG_KEY, f'$1"{_LONG_KEY}":$2,"{_ITS_VALUE}"'
    )
    parser_input = F.when(
        F.octet_length("_json") > _MAX_KEY_LENGTH, with_short_keys
    ).otherwise(F.col("_json"))
    parsed = F.from_json(
        parser_input,
        f"{_LIST} array<{element_type}>, broken string",
        _STRICT_JSON_OPTIONS,
    )
    segmented_df = df.withColumn("_json", text).withColumn(
        "_json", _split_at_depth("_json", max_depth)
    )
    parsed_df = with_column_once(
        segmented_df.withColumn("_json", wrapped_json), "_parsed", parsed
    )
    return with_column_once(parsed_df, name, result).drop("_json", "_parsed")


def _split_at_depth(text: str, max_depth: int) -> Column:
    """Split JSON into segments, with arrays and objects beyond ``max_depth`` at odd indexes."""
    is_opening = "token IN ('[', '{')"
    is_closing = "token IN (']', '}')"
    return F.expr(f"""
        CASE WHEN NOT contains({text}, '[') AND locate('{{', {text}, 2) = 0 THEN array({text})
        ELSE transform(array(regexp_extract_all({text}, r'{_BRACKET_OR_CONTENT}', 0)), tokens ->
            aggregate(
                tokens,
                struct(0 AS seen, 0 AS depth, array(0) AS cuts),
                (at, token) -> struct(
                    at.seen + 1 AS seen,
                    at.depth + int({is_opening}) - int({is_closing}) AS depth,
                    CASE WHEN {is_opening} AND at.depth = {max_depth} THEN at.cuts || array(at.seen)
                        WHEN {is_closing} AND at.depth = {max_depth + 1} THEN at.cuts || array(at.seen + 1)
                        ELSE at.cuts END AS cuts),
                at -> transform(at.cuts, (cut, no) -> array_join(
                    slice(tokens, cut + 1, coalesce(get(at.cuts, no + 1), at.seen) - cut), '')))
        )[0] END""")


def _tag_strings(text: Column) -> Column:
    return F.regexp_replace(text, _STRING_CONTENT, f'"{STRING_TAG}$1')


def _parsed_element(index: int) -> Column:
    return F.get(F.col("_parsed")[_LIST], index)


def _is_pair() -> Column:
    # Spark returns partial results for malformed JSON. Only the corrupt-record column flags it.
    return F.col("_parsed.broken").isNull() & (
        F.array_size(F.col("_parsed")[_LIST]) == 2
    )


def _is_object() -> Column:
    return (
        _is_pair()
        & _parsed_element(0).isNotNull()
        & _parsed_element(1)[_END].isNotNull()
    )
