"""Strict JSON decoding in a single pass on the JVM.

`from_json` alone is too permissive for dirty data: it coerces numbers to strings, ignores
trailing content after the first value, and does not distinguish truncated input from a type
mismatch. Here the input is either one complete JSON value of the expected shape or malformed,
and a field of the wrong JSON type becomes null without affecting the other fields.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    forall,
    from_json,
    get,
    inline,
    isnotnull,
    lit,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    try_validate_utf8,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from skyrisk.schemas import BOOLEAN, DOUBLE, INT, LONG, TEXT, record

VARIANT = VariantType()
VARIANT_LIST = ArrayType(VARIANT)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_VARIANT_KIND = {TEXT: "STRING", BOOLEAN: "BOOLEAN", INT: "BIGINT", LONG: "BIGINT"}
_ENVELOPE_COLUMNS = ("_values", "_complete", "_faulty", "_whole")
# Randomized so that input data cannot collide with or spoof the field name.
_SENTINEL_FIELD = f"s{secrets.token_hex(6)}"


def parse_json_object(df: DataFrame, json_col: Column, schema: StructType) -> DataFrame:
    """Parse the JSON object in `json_col`, adding the `schema` fields and a `malformed` flag.

    All fields are null for malformed input.
    """
    parsed, value = _parse(df, json_col, schema)
    fields = {
        field.name: _restore_text(value[field.name], field.dataType) for field in schema
    }
    return parsed.withColumns({"malformed": value.isNull(), **fields}).drop(
        *_ENVELOPE_COLUMNS
    )


def parse_json_array(
    df: DataFrame, json_col: Column, schema: StructType, name: str
) -> DataFrame:
    """Parse a JSON array of objects into the column `name`, which is null for any other input."""
    parsed, value = _parse(df, json_col, ArrayType(schema))
    restored = transform(value, lambda element: _restore_fields(element, schema))
    objects = when(forall(value, isnotnull), restored)
    return parsed.withColumn(name, objects).drop(*_ENVELOPE_COLUMNS)


def explode_json_array(df: DataFrame, json_col: Column, name: str) -> DataFrame:
    """Explode a JSON array into one JSON string per row; any other input produces no rows."""
    parsed, value = _parse(df, json_col, VARIANT_LIST)
    elements = parsed.withColumn(name, explode(value)).drop(*_ENVELOPE_COLUMNS)
    return elements.withColumn(name, to_json(name))


def might_contain_word(json_col: Column, word: str) -> Column:
    """Cheaply test whether a string in the JSON may contain the alphabetic `word`.

    There are no false negatives, so prefiltering on a rare value avoids parsing most rows.
    """
    return json_col.contains(word) | json_col.contains("\\u00")


def from_variant(value: Column, data_type: DataType) -> Column:
    """Cast a variant to a scalar or array `data_type`, returning null on a JSON type mismatch."""
    if isinstance(data_type, ArrayType):
        elements = value.try_cast(VARIANT_LIST)
        return transform(
            elements, lambda element: from_variant(element, data_type.elementType)
        )
    variant_type = schema_of_variant(value)
    if data_type == DOUBLE:
        type_matches = ~variant_type.isin("STRING", "BOOLEAN")
    else:
        type_matches = variant_type == _VARIANT_KIND[data_type]
    return when(type_matches, value.try_cast(data_type.simpleString()))


def _parse(
    df: DataFrame, json_col: Column, data_type: DataType
) -> tuple[DataFrame, Column]:
    """Parse `json_col` wrapped in a two-element array whose second element is a sentinel.

    The sentinel comes second only if the input is exactly one value. The parser tolerates both
    type and syntax errors inside a requested field, so the few records flagged as corrupt are
    reparsed without requesting any data fields. Both results pass through a generator, which stops
    the optimizer from inlining the parse into every downstream filter.
    """
    is_array = isinstance(data_type, ArrayType)
    sentinel = (
        f'[{{"{_SENTINEL_FIELD}":true}}]'
        if is_array
        else f'{{"{_SENTINEL_FIELD}":true}}'
    )
    prefix = lit(f'{{"{_SENTINEL_FIELD}":[')
    suffix = lit(f',{sentinel}],"complete":true}}')
    wrapped = concat(prefix, try_validate_utf8(json_col), suffix)
    array_type = ArrayType(_with_sentinel_field(_text_as_variant(data_type)))
    schema = record(**{_SENTINEL_FIELD: array_type}, complete=BOOLEAN, faulty=TEXT)
    parsed = from_json(
        wrapped, schema, {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "faulty"}
    )

    values, complete, corrupt_record, valid_flag = map(col, _ENVELOPE_COLUMNS)
    has_sentinel = (size(values) == 2) & _is_sentinel(get(values, 1), data_type)
    syntax_ok = from_json(
        corrupt_record, record(complete=BOOLEAN), _STRICT_JSON_OPTIONS
    ).complete
    is_valid = complete & has_sentinel & (corrupt_record.isNull() | syntax_ok)
    flattened = df.select("*", inline(array(parsed)).alias(*_ENVELOPE_COLUMNS[:-1]))
    validated = flattened.select(
        "*", explode(array(is_valid)).alias(_ENVELOPE_COLUMNS[-1])
    )
    return validated, when(valid_flag, get(values, 0))


def _with_sentinel_field(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_sentinel_field(data_type.elementType))
    return (
        data_type
        if data_type == VARIANT
        else record(data_type, **{_SENTINEL_FIELD: BOOLEAN})
    )


def _is_sentinel(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return _is_sentinel(get(value, 0), data_type.elementType)
    if data_type == VARIANT:
        return try_variant_get(value, f"$.{_SENTINEL_FIELD}", "boolean")
    return value[_SENTINEL_FIELD]


def _text_as_variant(data_type: DataType) -> DataType:
    """Recursively replace string types with variants, which preserve the original JSON type."""
    if isinstance(data_type, StructType):
        return record(
            **{field.name: _text_as_variant(field.dataType) for field in data_type}
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_text_as_variant(data_type.elementType))
    return VARIANT if data_type == TEXT else data_type


def _restore_text(value: Column, data_type: DataType) -> Column:
    if _text_as_variant(data_type) == data_type:
        return value
    if isinstance(data_type, StructType):
        return when(value.isNotNull(), _restore_fields(value, data_type))
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: _restore_text(element, data_type.elementType)
        )
    return from_variant(value, data_type)


def _restore_fields(value: Column, schema: StructType) -> Column:
    fields = [
        _restore_text(value[field.name], field.dataType).alias(field.name)
        for field in schema
    ]
    return struct(*fields)
