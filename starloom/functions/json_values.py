"""Strict JSON parsing and predicates for parsed values.

Spark's parsers stop after the first value, so they accept ``{"a": 1} junk``. To detect trailing content, the input is
parsed as the middle element of an array, between two sentinels. Each sentinel contains a hash of the input, so the
input cannot forge one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    json_array_length,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    substring,
    substring_index,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "troubled",
}
# Matches values that Spark may have reformatted: numbers, and arrays or objects that could contain them.
_REFORMATTED_VALUE_PATTERN = (
    r'\A(0\z|-?[0-9]+\.[0-9]+(E-?[0-9]+)?\z|"-?Infinity"\z|[\[{])'
)
# Captures the text before the next number outside a string literal (group 1) and the number itself (group 2).
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([0-9-][0-9.eE+-]*+)'


def _digest(text: Column) -> Column:
    return xxhash64(text)


def _wrap_with_sentinels(text: Column) -> Column:
    sentinel = concat(lit('{"_mark":'), _digest(text).cast("string"), lit("}"))
    return concat(lit("["), sentinel, lit(","), text, lit(","), sentinel, lit("]"))


def _pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator to block predicate pushdown, which would repeat the parsing."""
    return explode(array(value))


def with_json_object(
    df: DataFrame, json_col: str, schema: str, output_col: str
) -> DataFrame:
    """Parse ``json_col`` with ``schema`` into the struct ``output_col``, or null if not exactly one JSON object.

    A type mismatch nulls only the affected field. Non-string values in string fields are returned as JSON text, with
    number literals preserved as written.
    """
    source = col(json_col)
    document = concat(lit('{"elements":'), _wrap_with_sentinels(source), lit("}"))
    parsed = from_json(
        document,
        f"elements array<struct<{schema}, _mark long>>, troubled string",
        _PARSER_OPTIONS,
    )
    elements = col(output_col)["elements"]
    first, middle, last = (get(elements, index) for index in range(3))
    is_complete = (
        (size(elements) == 3)
        & (first["_mark"] == _digest(source))
        & (last["_mark"] == first["_mark"])
    )
    # Spark tolerates syntax errors in a field just like type mismatches. Only records flagged corrupt are revalidated.
    is_well_formed = col(output_col)["troubled"].isNull() | (
        json_array_length(_wrap_with_sentinels(source)) == 3
    )
    value = when(is_complete & is_well_formed, middle.dropFields("_mark"))
    df = df.withColumn(output_col, _pushdown_barrier(parsed)).withColumn(
        output_col, _pushdown_barrier(value)
    )
    restored = _preserve_number_literals(
        col(output_col), df.schema[output_col].dataType, source
    )
    return df.withColumn(output_col, _pushdown_barrier(restored))


def _preserve_number_literals(
    value: Column, schema: StructType, source: Column
) -> Column:
    """Undo Spark's number formatting (``1.50`` to "1.5") by reparsing affected string fields with numbers quoted."""
    tag = concat(lit("#"), F.hex(_digest(source)), lit("#"))
    quoted = regexp_replace(
        source,
        lit(_NEXT_NUMBER_PATTERN),
        concat(lit('$1"<'), tag, lit("$2"), tag, lit('>"')),
    )
    tag_pattern = concat(lit('"?<'), tag, lit("|"), tag, lit('>"?'))

    def restore_field(field: StructField) -> Column:
        if field.dataType != StringType():
            return value[field.name].alias(field.name)
        reparsed = regexp_replace(
            from_json(quoted, StructType([field]))[field.name], tag_pattern, lit("")
        )
        # Checking a prefix is enough and avoids scanning long strings.
        needs_reparse = substring(value[field.name], 1, 32).rlike(
            _REFORMATTED_VALUE_PATTERN
        )
        return (
            when(needs_reparse, reparsed).otherwise(value[field.name]).alias(field.name)
        )

    return when(value.isNotNull(), struct(*map(restore_field, schema.fields)))


def with_json_value(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Parse ``json_col`` into the variant ``output_col``, or null if not exactly one JSON value.

    Duplicate keys resolve to the last value. Spark only supports this through a session config, which is enabled here.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    elements = try_parse_json(_wrap_with_sentinels(col(json_col)))
    is_complete = try_variant_get(col(output_col), "$[2]._mark", "long") == _digest(
        col(json_col)
    )
    value = when(is_complete, value_at(col(output_col), "$[1]"))
    return df.withColumn(output_col, _pushdown_barrier(elements)).withColumn(
        output_col, value
    )


def value_at(value: Column, path: str) -> Column:
    """Extract the variant at a JSON path. A missing path returns SQL null; an explicit null returns JSON null."""
    return try_variant_get(value, path, "variant")


def json_kind(value: Column) -> Column:
    """Return the top-level type name of a variant.

    One of ``OBJECT``, ``ARRAY``, ``STRING``, ``BOOLEAN``, ``BIGINT``, ``DECIMAL``, ``DOUBLE`` or ``VOID`` (JSON null).
    """
    return substring_index(substring_index(schema_of_variant(value), "<", 1), "(", 1)


def is_object(value: Column) -> Column:
    """Check whether a variant is a JSON object. Unlike ``json_kind``, this does not inspect its contents."""
    return value.try_cast("struct<any_field: variant>").isNotNull()


def is_blank(value: Column) -> Column:
    """Check whether a variant is missing, null, false, zero or an empty string, array or object."""
    return value.isNull() | to_json(value).isin(
        "null", "false", "0", "0.0", "-0.0", '""', "[]", "{}"
    )
