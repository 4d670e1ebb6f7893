"""Expressions for answer codes. Codes are stored as strings because a column's type can vary between waves."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DecimalType, DoubleType, FloatType

NUMBER = r"\A-?[0-9]+(?:\.[0-9]+)?\z"

# Line formats in a text codebook, in order of precedence.
LABELLED_ENTRY = r"(?s)\A(?!\.\[)(?>(.+?)\.\[)([^ \]]+)\](?: (.*))?\z"
SYSTEM_MISSING_ENTRY = r"\A([^ \[\]]+)\.NA\z"
PLAIN_ENTRY = r"\A([^ \[\].]+)\.([^ \[\]]+)\z"


def to_number(code: Column) -> Column:
    """Cast a plain decimal code to double. Anything else, such as ``NaN``, ``1e3`` or `` 1``, becomes null."""
    return F.when(code.rlike(NUMBER), code.try_cast("double"))


def to_id(code: Column) -> Column:
    """Cast a digits-only code to bigint. Return null for other input or on overflow."""
    return F.when(code.rlike(r"\A[0-9]+\z"), code.try_cast("bigint"))


def null_if_out_of_range(
    value: Column, lower_bound: float, upper_bound: float
) -> Column:
    """Return the value if it is within the inclusive bounds, otherwise null."""
    return F.when(value.between(lower_bound, upper_bound), value)


def unanimous_value(values: Column) -> Column:
    """Return the value shared by all non-null elements of an array, or null if they differ."""
    return F.when(F.array_min(values) == F.array_max(values), F.array_min(values))


def has_conflicting_values(values: Column) -> Column:
    """Return whether an array contains more than one distinct non-null value."""
    return ~F.array_min(values).eqNullSafe(F.array_max(values))


def drop_zero_fraction(text: Column) -> Column:
    """Normalize codes like ``3.0`` to ``3`` so they match their value labels. Other strings are unchanged."""
    integer_part = F.regexp_replace(text, r"\A(-?[0-9]+)\.0+\z", "$1")
    return F.when(text.contains(".0"), integer_part).otherwise(text)


def canonical_code(value: Column, data_type: DataType) -> Column:
    """Format a typed value as a code with no exponent or trailing zeros. NaN and infinity become null."""
    if isinstance(data_type, BooleanType):
        return value.cast("int").cast("string")
    if isinstance(data_type, DecimalType):
        return _strip_trailing_zeros(value.cast("string"))
    if isinstance(data_type, (FloatType, DoubleType)):
        sign = F.when(value < 0, "-").otherwise("")
        magnitude = F.abs(value)
        expanded = F.concat(
            sign,
            _strip_trailing_zeros(
                _expand_scientific_notation(
                    _shortest_round_trip_string(magnitude, data_type)
                )
            ),
        )
        # Fast path: nearly all codes are small integers, or fractions that Spark formats without an exponent.
        return (
            F.when(
                (magnitude < 1e7) & (value == F.rint(value)),
                value.cast("int").cast("string"),
            )
            .when((magnitude < 1e7) & (magnitude > 1e-3), value.cast("string"))
            .when(magnitude < float("inf"), expanded)
        )
    return value.cast("string")


def _shortest_round_trip_string(magnitude: Column, data_type: DataType) -> Column:
    """Format a number without the redundant digits that Java versions before 19 emit for some large values."""
    precisions, max_exact_int = (
        ((5, 6, 7), 2**24) if isinstance(data_type, FloatType) else ((14, 15), 2**53)
    )
    candidates = (
        F.format_string(f"%.{n}E", magnitude.cast("double")) for n in precisions
    )
    shortest = F.coalesce(
        *(F.when(text.cast(data_type) == magnitude, text) for text in candidates)
    )
    return F.coalesce(
        F.when(magnitude > max_exact_int, shortest), magnitude.cast("string")
    )


def _strip_trailing_zeros(number: Column) -> Column:
    trimmed = F.rtrim(F.rtrim(number, F.lit("0")), F.lit("."))
    return F.when(number.contains("."), trimmed).otherwise(number)


def _expand_scientific_notation(number: Column) -> Column:
    digits = F.translate(F.substring_index(number, "E", 1), ".", "")
    exponent = F.substring_index(number, "E", -1).try_cast("int")
    left_shifted = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    right_shifted = F.concat(
        F.rpad(digits, exponent + 1, "0"), F.lit("."), F.substr(digits, exponent + 2)
    )
    return (
        F.when(~number.contains("E"), number)
        .when(exponent < 0, left_shifted)
        .otherwise(right_shifted)
    )


def code_sort_keys(code: Column) -> list[Column]:
    """Return sort keys that order numeric codes by value, followed by other strings, then nulls.

    Numbers are compared as digit strings because long IDs would lose precision as doubles.
    """
    digits = F.ltrim(_strip_trailing_zeros(code), F.lit("-0"))
    n_integer_digits = F.length(F.substring_index(digits, ".", 1))
    magnitude_key = F.concat(F.lpad(n_integer_digits.cast("string"), 10, "0"), digits)
    is_negative = code.startswith("-") & (digits != "")
    return [
        F.when(is_negative & code.rlike(NUMBER), magnitude_key).desc_nulls_last(),
        F.when(code.rlike(NUMBER), magnitude_key).asc_nulls_last(),
        code.asc_nulls_last(),
    ]


def display_value(code: Column, label: Column) -> Column:
    """Format a code for a codebook: ``[1] Left`` if labelled, the code alone if not, or ``NA`` if null."""
    return F.coalesce(F.concat(F.lit("["), code, F.lit("] "), label), code, F.lit("NA"))


def format_value_entry(code: Column, label: Column, n: Column) -> Column:
    """Format a display value with its count, such as ``[1] Left: 42``."""
    return F.concat(display_value(code, label), F.lit(": "), n.cast("string"))


def parse_value_entry(entry: Column) -> Column:
    """Parse a codebook line into a struct of form, var_name, value_code and value_label.

    The forms are ``v40.[1] Left`` (labelled), ``v40.NA`` (system_missing), ``w9.0.875`` (plain)
    and unparsed.
    """

    def build_struct(form: str, pattern: str = "", n_groups: int = 0) -> Column:
        fields = [F.lit(form).alias("form")]
        for group, name in enumerate(
            ("var_name", "value_code", "value_label"), start=1
        ):
            text = (
                F.regexp_extract(entry, pattern, group)
                if group <= n_groups
                else F.lit("")
            )
            fields.append(F.nullif(text, F.lit("")).alias(name))
        return F.struct(*fields)

    return (
        F.when(entry.rlike(LABELLED_ENTRY), build_struct("labelled", LABELLED_ENTRY, 3))
        .when(
            entry.rlike(SYSTEM_MISSING_ENTRY),
            build_struct("system_missing", SYSTEM_MISSING_ENTRY, 1),
        )
        .when(entry.rlike(PLAIN_ENTRY), build_struct("plain", PLAIN_ENTRY, 2))
        .otherwise(build_struct("unparsed"))
    )
