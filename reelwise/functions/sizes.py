"""Column expressions that estimate in-memory row sizes on the executors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

# Maximum size of a number, a date or the offset of a variable-length value.
SLOT_BYTES = 8
BASELINE_ROW_BYTES = 64


def has_fixed_width(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(has_fixed_width(field.dataType) for field in data_type)
    return not isinstance(data_type, StringType | BinaryType | ArrayType)


def row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes, erring on the high side."""
    return sum(
        _estimate_value_bytes(df[field.name], field.dataType) for field in df.schema
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    zero = F.lit(0).cast("long")
    match data_type:
        case StructType():
            return sum(
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            )
        case StringType() | BinaryType():
            payload_bytes = F.octet_length(value)
        case ArrayType(elementType=element_type) if has_fixed_width(element_type):
            payload_bytes = F.array_size(value) * _estimate_value_bytes(
                F.get(value, 0), element_type
            )
        case ArrayType(elementType=element_type):
            payload_bytes = F.aggregate(
                value, zero, lambda acc, x: acc + _estimate_value_bytes(x, element_type)
            )
        case _:
            payload_bytes = zero
    return F.coalesce(payload_bytes, zero) + SLOT_BYTES


def estimate_row_weight(df: DataFrame) -> Column:
    """Estimate each row's weight for task sizing, as a multiple of `BASELINE_ROW_BYTES` (minimum 1)."""
    return F.greatest(row_bytes(df) / BASELINE_ROW_BYTES, F.lit(1.0))
