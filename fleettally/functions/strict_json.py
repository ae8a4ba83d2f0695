"""Strict, type-aware parsing of JSON objects on top of ``from_json``.

``from_json`` alone is too permissive for validation: it parses ``12`` and ``"12"`` into the same
string, reformats numbers, and ignores anything after the first value. To avoid this, the input is
preprocessed. Every string and number becomes a string prefixed with a type marker, and the text is
wrapped in an array that ends with a sentinel, so trailing content is detected.

The parser rejects values nested about a thousand levels deep. Deeply nested input is therefore
split into layers, each of which must be valid.
"""

import sys
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType

from fleettally.functions import ColumnOrName
from fleettally.functions.values import let
from fleettally.schemas import DOUBLE, STRING, record

_MARKER, _NUMBER_MARKER = "s", "n"
_JSON_STRING = r'(?s)"([^"\\]*(?:\\.[^"\\]*)*+"?)'
# Captures the text before the next unquoted number, and the number unless it is used as a key.
_NEXT_NUMBER = (
    r'(?s)\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"0-9-]++)*+)'
    r"(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*:)"
)
_BRACKET_OR_CONTENT = r'(?s)[\[\]{}]|(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"?|[^"\[\]{}]++)++'
_LAYER_DEPTH = 500
# Safe as a delimiter because valid JSON never contains this character unescaped.
_LAYER_START = "\x01"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse(text: ColumnOrName, field_names: Iterable[str] | None = None) -> Column:
    """Parse JSON text; return null unless it is exactly one strictly valid JSON object.

    If ``field_names`` is given, keep only those top-level fields. Otherwise, return all as a map.
    """
    if field_names is None:
        object_type = MapType(STRING, STRING)
    else:
        object_type = record(
            end=STRING, **{_MARKER + name: STRING for name in field_names}
        )
    marked = regexp_replace(text, _JSON_STRING, f'"{_MARKER}$1')
    marked = regexp_replace(marked, _NEXT_NUMBER, f'$1"{_NUMBER_MARKER}$2"')

    def get_root_if_valid(parsed_layers: Column) -> Column:
        return when(forall(parsed_layers, isnotnull), parsed_layers[0])

    return let(
        transform(
            let(marked, _split_layers), lambda layer: _parse_object(layer, object_type)
        ),
        get_root_if_valid,
    )


def _split_layers(marked: Column) -> Column:
    """Split JSON text every ``_LAYER_DEPTH`` nesting levels and return the layers, root first."""

    def track_depth(depth: Column, piece: Column) -> Column:
        return when(depth < _LAYER_DEPTH, depth + _depth_change(piece)).otherwise(depth)

    fragments = regexp_extract_all(marked, lit(_BRACKET_OR_CONTENT), 0)
    is_long = octet_length(marked) >= _LAYER_DEPTH
    needs_split = is_long & (aggregate(fragments, lit(0), track_depth) == _LAYER_DEPTH)
    initial_state = _make_split_state(lit(0), lit(""), array().cast(ArrayType(STRING)))
    layers = aggregate(
        fragments,
        initial_state,
        _append_fragment,
        lambda acc: array_prepend(acc.cut, acc.text),
    )
    return when(needs_split, layers).otherwise(array(marked))


def _depth_change(piece: Column) -> Column:
    return when(piece.isin("[", "{"), 1).when(piece.isin("]", "}"), -1).otherwise(0)


def _make_split_state(depth: Column, text: Column, extracted_layers: Column) -> Column:
    return struct(
        depth.alias("depth"), text.alias("text"), extracted_layers.alias("cut")
    )


def _append_fragment(so_far: Column, piece: Column) -> Column:
    """Append a fragment. If it closes a layer, extract that layer and replace it with JSON null."""

    def is_layer_boundary(level: Column) -> Column:
        return (level > 0) & (level % _LAYER_DEPTH == 0)

    depth_delta = _depth_change(piece)
    depth = so_far.depth + depth_delta
    delimiter = when(
        (depth_delta > 0) & is_layer_boundary(depth), _LAYER_START
    ).otherwise("")
    appended_state = _make_split_state(
        depth, concat(so_far.text, delimiter, piece), so_far.cut
    )

    layer = substring_index(so_far.text, _LAYER_START, -1)
    outer_text = left(so_far.text, length(so_far.text) - length(layer) - 1)
    extracted_layers = array_append(
        so_far.cut, concat(lit('{"layer":'), layer, piece, lit("}"))
    )
    closed_state = _make_split_state(
        depth, concat(outer_text, lit("null")), extracted_layers
    )
    return when(
        (depth_delta < 0) & is_layer_boundary(so_far.depth), closed_state
    ).otherwise(appended_state)


def _parse_object(marked: Column, object_type: DataType) -> Column:
    # Every input key is prefixed with the marker, so the input cannot forge the "end" sentinel.
    wrapped = concat(lit('{"items":['), marked, lit(',{"end":""}]}'))
    schema = record(items=ArrayType(object_type), corrupt=STRING)
    return let(from_json(wrapped, schema, _STRICT_JSON_OPTIONS), _unwrap_object)


def _unwrap_object(parsed: Column) -> Column:
    is_complete = (
        parsed["corrupt"].isNull() & get(parsed["items"], 1)["end"].isNotNull()
    )
    return when(is_complete, get(parsed["items"], 0))


def field(json_object: Column, name: str) -> Column:
    """Return a raw field for ``cast_raw_value`` or ``type_name``; null if absent or JSON null."""
    return json_object[_MARKER + name]


def cast_raw_value(raw: Column, data_type: DataType) -> Column:
    """Cast a raw value to a string, integer or finite double; return null on a JSON type mismatch.

    The keys of a parsed object are also raw strings.
    """
    if data_type == STRING:
        return when(raw.startswith(_MARKER), substr(raw, lit(2)))
    number = raw_number_text(raw).try_cast(data_type)
    return (
        when(F.abs(number) <= sys.float_info.max, number)
        if data_type == DOUBLE
        else number
    )


def raw_number_text(raw: Column) -> Column:
    """Return the original text of a raw number, or null for any other JSON type."""
    return when(raw.startswith(_NUMBER_MARKER), substr(raw, lit(2)))


def type_name(raw: Column) -> Column:
    """Return the JSON type of a raw value: string, number, boolean, null, array or object."""
    first_char = substring(raw, 1, 1)
    return (
        when(raw.isNull(), "null")
        .when(first_char == _MARKER, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
