"""Strict JSON parsing and validation.

Spark's parsers stop after the first value and ignore trailing content, so a file with a corrupt
tail would be accepted. These expressions wrap the text in an envelope that must parse completely.

The expressions grow with the schema, so the functions accept and return SQL strings. Spark parses
a string in one JVM call, whereas building ``Column`` objects would take around a thousand.
"""

from pyspark.sql.types import ArrayType, DataType, DoubleType, StructType

_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                  'columnNameOfCorruptRecord', 'rejected')"""


def is_json(text: str) -> str:
    """Check whether ``text`` is exactly one valid JSON value. False for null and empty text.

    Only a single value is valid both as an object member and as the sole element of an array.
    Both checks skip over the value without materializing it.
    """
    envelope = f"""concat('{{"value":', {text}, ',"closed":true}}')"""
    return f"""coalesce(from_json({envelope}, 'closed boolean', {_OPTIONS}).closed
                        AND json_array_length(concat('[', {text}, ']')) = 1, false)"""


def is_json_list(text: str) -> str:
    """Check whether ``text`` starts a JSON array. The prefix check usually avoids the regex."""
    return rf"(NOT startswith({text}, '{{') AND {text} RLIKE r'^\s*\[')"


def parse_values(text: str, data_type: DataType) -> str:
    """Parse comma-separated JSON values as ``data_type`` into a struct's ``values`` array."""
    envelope = f"""concat('{{"values":[', {text}, '],"closed":true}}')"""
    schema_ddl = (
        f"values array<{data_type.simpleString()}>, closed boolean, rejected string"
    )
    return f"from_json({envelope}, '{schema_ddl}', {_OPTIONS})"


def is_single_valid_value(parsed: str) -> str:
    """Check whether ``parse_values`` found exactly one valid JSON value of the expected type."""
    return f"""coalesce({parsed}.closed AND {parsed}.rejected IS NULL
                        AND size({parsed}.values) = 1, false)"""


def _get_field(value: str, name: str) -> str:
    return f"try_variant_get({value}, '$.{name}')"


def _apply_to_elements(function: str, value: str, body: str) -> str:
    return f"{function}(try_cast({value} AS array<variant>), item -> {body})"


def _is_number(value: str) -> str:
    return f"(schema_of_variant({value}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)')"


def conform_to_type(value: str, data_type: DataType) -> str:
    """Recursively cast a variant to ``data_type``; values of the wrong JSON type become null.

    A plain cast would coerce the string "80" and the boolean true to numbers.
    """
    if isinstance(data_type, StructType):
        fields = (
            f"{conform_to_type(_get_field(value, f.name), f.dataType)} AS {f.name}"
            for f in data_type
        )
        return f"IF(try_cast({value} AS struct<>) IS NULL, NULL, struct({', '.join(fields)}))"
    if isinstance(data_type, ArrayType):
        return _apply_to_elements(
            "transform", value, conform_to_type("item", data_type.elementType)
        )
    if isinstance(data_type, DoubleType):
        return f"IF({_is_number(value)}, try_cast({value} AS double), NULL)"
    return f"try_cast({value} AS {data_type.simpleString()})"


def has_mistyped_number(value: str, data_type: DataType) -> str:
    """Check a variant for non-null, non-numeric values where ``data_type`` expects a double."""
    if isinstance(data_type, StructType):
        field_checks = (
            has_mistyped_number(_get_field(value, f.name), f.dataType)
            for f in data_type
        )
        return f"({' OR '.join(field_checks)})"
    if isinstance(data_type, ArrayType):
        element_check = has_mistyped_number("item", data_type.elementType)
        return f"coalesce({_apply_to_elements('exists', value, element_check)}, false)"
    if isinstance(data_type, DoubleType):
        return f"({value} IS NOT NULL AND NOT is_variant_null({value}) AND NOT {_is_number(value)})"
    return "false"
