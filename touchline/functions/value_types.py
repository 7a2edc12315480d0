"""Type inference for string values and type widening across groups of values.

Types form a lattice: bigint widens to double, and double and boolean widen to string. Each type's
bitmask includes the bits of all narrower types, so the common type is a bitwise OR. OR is commutative
and associative, so types can be merged per task, per file, or incrementally into an earlier result.
"""

from pyspark.sql import Column
from pyspark.sql.functions import bit_or, coalesce, lit, map_from_arrays, when

from touchline.functions.csv import parse_integer
from touchline.functions.numeric import is_finite

STRING_TYPE = "string"
_TYPE_BITMASKS = {
    "boolean": 0b0001,
    "bigint": 0b0010,
    "double": 0b0110,
    STRING_TYPE: 0b1111,
}
_BOOLEAN = r"(?i)\A(?:true|false)\z"
_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def infer_value_type(text: Column) -> Column:
    """Infer the narrowest type (boolean, bigint, double or string) of the untrimmed text. Null if it is empty."""
    return (
        when(text.rlike(_BOOLEAN), "boolean")
        .when(parse_integer(text, "bigint").isNotNull(), "bigint")
        .when(text.rlike(_DECIMAL) & is_finite(text.try_cast("double")), "double")
        .when(text != "", STRING_TYPE)
    )


def common_type(types: Column) -> Column:
    """Aggregate a group's ``types`` to their narrowest common type, or null if there are none."""
    merged_mask = bit_or(
        map_from_arrays(lit(list(_TYPE_BITMASKS)), lit(list(_TYPE_BITMASKS.values())))[
            types
        ]
    )
    candidates = (
        when(merged_mask == mask, name) for name, mask in _TYPE_BITMASKS.items()
    )
    return coalesce(*candidates, when(merged_mask.isNotNull(), STRING_TYPE))
