"""Exact arithmetic, statistics and formatting of claim amounts."""

from decimal import Context, Decimal

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from claimsieve.schemas import MONEY

# Relative floating-point error tolerated in an outlier bound: 16 units in the last place (ULPs).
FLOAT_TOLERANCE = 2.0**-48

# A threshold fitted on a small sample can equal one of its claims, so require this much excess.
THRESHOLD_MARGIN = 0.0001

# Decimal context with enough precision to multiply two amounts without rounding.
EXACT_CONTEXT = Context(prec=2 * MONEY.precision)

_REDUCED_PRECISION_TYPE = DecimalType(MONEY.precision - 1, MONEY.scale)
_MAX_AMOUNT = Decimal(f"{'9' * MONEY.precision}e-{MONEY.scale}")

# Amounts at least this large are split into whole units (stored as a long) and an exact remainder.
_LARGE_VALUE_THRESHOLD = 2.0**20
_UNIT = 16
_UNIT_MODULI = (2**10, 2**35)


def amount_literal(amount: Decimal | None) -> Column:
    """Create a `MONEY` literal, capped at the type's maximum, which no amount can exceed."""
    return F.lit(None if amount is None else f"{min(amount, _MAX_AMOUNT):f}").cast(
        MONEY
    )


def from_float(number: Column | str) -> Column:
    """Convert a float or double to its shortest round-trip decimal, rounded half-even to 18 places.

    For example, a 32-bit 0.1 becomes exactly 0.1. Returns null for NaN, infinity and overflow.
    """

    # Before version 19, Java formats some numbers with more digits than necessary.
    @F.arrow_udf("string")
    def to_shortest_string(numbers: pa.Array) -> pa.Array:
        return pa.array(numbers.to_numpy(zero_copy_only=False).astype(str), pa.string())

    number_str = to_shortest_string(number)
    fraction = F.bround(number_str.try_cast(DecimalType(38, 37)), MONEY.scale).cast(
        MONEY
    )
    return F.when(F.abs(number) < 1, fraction).when(
        F.abs(number) < 1e21, number_str.try_cast(MONEY)
    )


def format_amount(amount: Column | str) -> Column:
    """Format an amount with comma thousands separators and two decimals, rounded half-even."""
    return F.format_number(F.bround(amount, 2), 2)


def sum_amounts(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, returning zero for empty or all-null input."""
    return F.coalesce(F.sum(amount), F.lit(0).cast(MONEY))


def exact_add(left: Column, right: Column) -> Column:
    """Add amounts, preserving the last decimal place that Spark's `+` drops at full precision."""
    exact = left.try_cast(_REDUCED_PRECISION_TYPE) + right.try_cast(
        _REDUCED_PRECISION_TYPE
    )
    return F.coalesce(exact, (left + right).cast(MONEY))


def exact_subtract(left: Column, right: Column) -> Column:
    """Subtract amounts, preserving the last decimal place as `exact_add` does."""
    exact = left.try_cast(_REDUCED_PRECISION_TYPE) - right.try_cast(
        _REDUCED_PRECISION_TYPE
    )
    return F.coalesce(exact, (left - right).cast(MONEY))


def difference(left: Column, right: Column) -> Column:
    """Return `left - right` as a double, subtracting before the cast to avoid precision loss."""
    exact = left.try_cast(_REDUCED_PRECISION_TYPE) - right.try_cast(
        _REDUCED_PRECISION_TYPE
    )
    return F.coalesce(exact.cast("double"), (left - right).cast("double"))


def moment_aggregates(amount: Column | str = "amount") -> list[Column]:
    """Build the `claim_count`, `mean_amount`, `exact_mean` and `sd_amount` aggregates.

    Also includes `unit_sum` and `rest_sum`, partial sums that can be re-aggregated and passed to
    `means_from_sums`. The sums do not overflow, and `sd_amount` (the population standard deviation)
    stays accurate even for very large amounts that differ only by cents.
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    amount_double = amount.cast("double")
    count = F.count(amount)
    is_small = F.abs(amount_double) < _LARGE_VALUE_THRESHOLD
    units = F.when(is_small, 0).otherwise((amount_double / _UNIT).cast("long"))
    exact_remainder = exact_subtract(
        amount, _units_to_amount((amount_double / _UNIT).cast("long"))
    )
    remainder = F.when(is_small, amount_double).otherwise(
        exact_remainder.cast("double")
    )

    # Reducing the units by a modulus shifts all amounts equally, preserving the standard deviation,
    # unless they straddle a multiple of it. Clustered amounts cannot also straddle a half multiple.
    min_units, max_units = F.min(units), F.max(units)
    stddev = F.when(F.min(amount) == F.max(amount), 0.0)
    for modulus in _UNIT_MODULI:
        for offset in (modulus // 2, 0):
            shifted_min, shifted_max, shifted_units = (
                F.pmod(n + offset, modulus) - modulus // 2
                for n in (min_units, max_units, units)
            )
            is_uniform_shift = max_units - shifted_max == min_units - shifted_min
            stddev = stddev.when(
                is_uniform_shift, F.stddev_pop(shifted_units * _UNIT + remainder)
            )

    unit_sum = F.sum(units.cast(DecimalType(24)))
    rest_sum = F.sum(F.when(is_small, amount.cast(MONEY)).otherwise(exact_remainder))
    return [
        count.alias("claim_count"),
        *means_from_sums(count, unit_sum, rest_sum),
        stddev.otherwise(F.stddev_pop(amount_double)).alias("sd_amount"),
        unit_sum.alias("unit_sum"),
        rest_sum.alias("rest_sum"),
    ]


def means_from_sums(count: Column, unit_sum: Column, rest_sum: Column) -> list[Column]:
    """Compute `mean_amount` (double) and `exact_mean` (decimal) from `moment_aggregates` sums."""
    remainder_amount = _units_to_amount(F.try_mod(unit_sum, count)).cast(
        _REDUCED_PRECISION_TYPE
    )
    mean_remainder = F.try_divide(
        rest_sum.cast(_REDUCED_PRECISION_TYPE) + remainder_amount, count
    )
    mean = _saturating_add(
        _units_to_amount(F.call_function("div", unit_sum, count)), mean_remainder
    )
    return [mean.cast("double").alias("mean_amount"), mean.alias("exact_mean")]


def bound(k: float | Column) -> Column:
    """Return the outlier bound for a `moment_aggregates` row: mean plus `k` standard deviations."""
    return F.col("mean_amount") + F.col("sd_amount") * k


def outlier_threshold(k: float | Column, margin: float = 0.0) -> Column:
    """Return `bound` plus `margin` as a decimal threshold for claim amounts.

    A floating-point tolerance is added so that a claim exactly on the bound, such as the larger
    of only two, does not exceed it. Using a decimal allows predicate pushdown to the file scan.
    """
    scaled_stddev = F.col("sd_amount") * k
    # Magnitude of the values used to compute the standard deviation.
    magnitude = F.least(
        F.abs("mean_amount"), _LARGE_VALUE_THRESHOLD + F.col("sd_amount") * 2.0**30
    )
    offset = (
        scaled_stddev + (magnitude + F.abs(scaled_stddev)) * FLOAT_TOLERANCE + margin
    )
    return _saturating_add(F.col("exact_mean"), offset.try_cast(MONEY))


def _units_to_amount(units: Column) -> Column:
    return units.cast(DecimalType(19)) * _UNIT


def _saturating_add(left: Column, right: Column) -> Column:
    """Add like `exact_add`, but clamp to the range of `MONEY` on overflow."""
    exact = left.try_cast(_REDUCED_PRECISION_TYPE) + right.try_cast(
        _REDUCED_PRECISION_TYPE
    )
    limit = F.when(left > 0, amount_literal(_MAX_AMOUNT)).when(
        left < 0, amount_literal(_MAX_AMOUNT.copy_negate())
    )
    return F.coalesce(
        exact, (left + right).try_cast(MONEY), F.when(right.isNotNull(), limit)
    )
