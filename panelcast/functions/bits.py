"""Doubles as whole numbers that sort in the same order, and back.

The number is the double's own bit pattern, with the sign applied to the rest: 11
bits of exponent and 52 of fraction. Its leading bits name a range of values, and
every further bit halves the range, whatever the values' scale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FRACTION = 52
BIAS = 1023
INFINITY = 2047 << FRACTION


def ordered_bits(value: Column) -> Column:
    """``value`` (double) as a bigint; both zeros give 0, NaN sorts after infinity."""
    size = F.abs(value)
    # The logarithm may be rounded up or down to the next whole number; powers of two are exact.
    near = F.greatest(F.floor(F.log2(F.when(size > 0, size))), F.lit(1 - BIAS)).cast("int")
    low = near - (size < F.pow(F.lit(2.0), near)).cast("int")
    exponent = F.greatest(low + (size >= F.pow(F.lit(2.0), low + 1)).cast("int"), F.lit(1 - BIAS))
    fraction = size / F.pow(F.lit(2.0), exponent)  # from 1 up to 2; less for numbers too small for an exponent
    bits = (exponent + (BIAS - 1)).cast("bigint") * 2**FRACTION + (fraction * 2.0**FRACTION).cast("bigint")
    finite = F.when(size == 0, F.lit(0).cast("bigint")).otherwise(bits)
    known = F.when(F.isnan(value), F.lit(INFINITY + 1)).when(size == float("inf"), F.lit(INFINITY)).otherwise(finite)
    return F.when(value.isNotNull(), F.when(value < 0, -known).otherwise(known))


def double_of(bits: int) -> float:
    """The double that ``ordered_bits`` turned into ``bits``."""
    size = abs(bits)
    if size >= INFINITY:
        return float("nan") if size > INFINITY else float("inf") if bits > 0 else float("-inf")
    exponent, fraction = divmod(size, 2**FRACTION)
    value = fraction * 2.0 ** (1 - BIAS - FRACTION) if exponent == 0 else (1 + fraction / 2**FRACTION) * 2.0 ** (exponent - BIAS)
    return -value if bits < 0 else value
