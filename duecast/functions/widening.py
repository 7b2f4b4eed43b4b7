"""Type widening and lossless casting."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Maximum number of decimal digits for each integer type.
INTEGER_TYPE_PRECISION = {
    ByteType(): 3,
    ShortType(): 5,
    IntegerType(): 10,
    LongType(): 19,
}
MAX_DECIMAL_PRECISION = 38
TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)


def wider_type(one: DataType, other: DataType) -> DataType:
    """Return the narrowest common type, or raise TypeError if there is none (e.g. string and numeric).

    Mixed numeric types that include a floating-point type widen to double. Dates widen to timestamps,
    but timestamps with and without a time zone are incompatible. Arrays and maps are widened
    recursively, and struct fields are merged by name.
    """
    match one, other:
        case (NullType(), data_type) | (data_type, NullType()):
            return data_type
        case ArrayType(), ArrayType():
            return ArrayType(wider_type(one.elementType, other.elementType))
        case MapType(), MapType():
            return MapType(
                wider_type(one.keyType, other.keyType),
                wider_type(one.valueType, other.valueType),
            )
        case StructType(), StructType():
            field_types = {}
            for field in (*one, *other):
                field_types[field.name] = wider_type(
                    field_types.get(field.name, NullType()), field.dataType
                )
            return StructType([StructField(*pair) for pair in field_types.items()])
        case _ if one == other:
            return one
        case IntegralType(), IntegralType():
            return max(one, other, key=INTEGER_TYPE_PRECISION.get)
        case IntegralType() | DecimalType(), IntegralType() | DecimalType():
            decimal_types = [
                (
                    DecimalType(INTEGER_TYPE_PRECISION[t])
                    if t in INTEGER_TYPE_PRECISION
                    else t
                )
                for t in (one, other)
            ]
            integer_digits = max(t.precision - t.scale for t in decimal_types)
            scale = max(t.scale for t in decimal_types)
            if integer_digits + scale <= MAX_DECIMAL_PRECISION:
                return DecimalType(integer_digits + scale, scale)
        case NumericType(), NumericType():
            return DoubleType()
        case (DateType(), data_type) | (data_type, DateType()) if isinstance(
            data_type, TIMESTAMP_TYPES
        ):
            return data_type
    raise TypeError(
        f"No type holds both {one.simpleString()} and {other.simpleString()}"
    )


def cast_lossless(
    value: Column,
    source: DataType,
    target: DataType,
    on_error: Callable[[Column], Column],
) -> Column:
    """Cast ``value`` to ``target``, applying ``on_error`` where the cast is lossy (e.g. 2**53 + 1 to double)."""
    if source.simpleString() == target.simpleString():
        return value
    match source, target:
        case NullType(), _:
            return F.lit(None).cast(target)
        case ArrayType(), ArrayType():
            return F.transform(
                value,
                lambda x: cast_lossless(
                    x, source.elementType, target.elementType, on_error
                ),
            )
        case MapType(), MapType():
            with_cast_keys = F.transform_keys(
                value,
                lambda k, _: cast_lossless(k, source.keyType, target.keyType, on_error),
            )
            value_types = source.valueType, target.valueType
            return F.transform_values(
                with_cast_keys, lambda _, v: cast_lossless(v, *value_types, on_error)
            )
        case StructType(), StructType():
            source_types = {field.name: field.dataType for field in source}
            fields = [
                cast_lossless(
                    value[name],
                    source_types.get(name, NullType()),
                    target[name].dataType,
                    on_error,
                ).alias(name)
                for name in target.names
            ]
            return F.when(value.isNotNull(), F.struct(*fields))
    if _is_safe_integer_cast(source, target):
        return value.cast(target)
    converted = value.try_cast(target)
    is_lossless = (
        converted.isNotNull()
        if isinstance(source, StringType)
        else converted.try_cast(source) == value
    )
    if source == LongType() and isinstance(target, (FloatType, DoubleType)):
        # The maximum bigint rounds up to 2**63 and is clamped when cast back, so the round-trip check misses it.
        is_lossless &= value < 2**63 - 1
    return F.when(value.isNull() | is_lossless, converted).otherwise(on_error(value))


def _is_safe_integer_cast(source: DataType, target: DataType) -> bool:
    if isinstance(target, TIMESTAMP_TYPES):
        return isinstance(source, (DateType, *TIMESTAMP_TYPES))
    if isinstance(target, DoubleType):
        return isinstance(source, (ByteType, ShortType, IntegerType, FloatType))
    return source in INTEGER_TYPE_PRECISION and INTEGER_TYPE_PRECISION[
        source
    ] <= INTEGER_TYPE_PRECISION.get(target, 0)
