"""Compare a value with its group's mean and standard deviation, with exact results for all integers.

In a group of two, both values are exactly one standard deviation from the mean, so floating-point rounding would
determine the result. The comparisons are therefore rearranged to avoid division and square roots. For integers, the
intermediate values reach sixty digits and would overflow any exact Spark type, so they are stored as lists of *limbs*:
the coefficients of the powers of ``LIMB_BASE``. Floating point is used where it is provably correct, with limb
arithmetic as the fallback.

Non-integer values are already inexact, so differences within the floating-point tolerance are treated as zero.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import zip_longest

from loanloom.functions.parsing import INTEGER_TYPES

# Three limbs hold a 64-bit integer, and their sums fit 64 bits in groups of up to 10**11 rows.
LIMB_BASE = 2**21
# Relative differences up to this may be rounding errors.
ROUNDING_TOLERANCE = "1e-14"
# Every integer below this is exactly representable as a double.
MAX_EXACT_DOUBLE_INT = 2**53

# SQL expressions for the limbs of one number, least significant first. A limb may be negative or exceed the base.
_Limbs = Sequence[str]


class DeviationSql:
    """SQL builder for one ``value`` column. The caller must supply the group sums in the columns named by ``sums``."""

    def __init__(self, value: str, data_type: str, prefix: str):
        self._real = f"double({value})"
        self._is_integer = data_type in INTEGER_TYPES
        if self._is_integer:
            self._limbs = [
                f"(bigint({value}) % {LIMB_BASE})",
                f"({value} div {LIMB_BASE} % {LIMB_BASE})",
                f"({value} div {LIMB_BASE**2})",
            ]
            square = _multiply_limbs(self._limbs, self._limbs)
            square = _add_limbs(
                [f"{limb} % {LIMB_BASE}" for limb in square],
                ["0", *(f"{limb} div {LIMB_BASE}" for limb in square)],
            )
        else:
            self._limbs, square = [self._real], [f"{self._real} * {self._real}"]

        self._count = f"{prefix}_count"
        self._total = [f"{prefix}_sum{i}" for i in range(len(self._limbs))]
        self._squares = [f"{prefix}_squares{i}" for i in range(len(square))]
        # Maps each column name to the per-row expression to sum over the group.
        self.sums = {
            self._count: f"int({value} is not null)",
            **dict(zip(self._total, self._limbs)),
            **dict(zip(self._squares, square)),
        }

    @property
    def side(self) -> str:
        """SQL for the sign of ``n x - sum``: 1 above the mean, -1 below it and 0 if equal."""
        return self._sign(
            self._rough_offset,
            f"sqrt({self._count} * {_limbs_to_double(self._squares)})",
            self._offset,
        )

    def is_within(self, num_stddevs: float) -> str:
        """Return a SQL predicate for whether the value is within ``num_stddevs`` standard deviations of the mean.

        Evaluated as ``(n x - sum)^2 <= k^2 (n squares - sum^2)``, where ``k`` is ``num_stddevs``.
        """
        numerator, denominator = (Fraction(str(num_stddevs)) ** 2).as_integer_ratio()
        total = _cast_limbs_to_decimal(self._total)
        offset = self._offset
        scaled_variance = _add_limbs(
            _multiply_limbs([self._count], _cast_limbs_to_decimal(self._squares)),
            _multiply_limbs(total, total),
            "-",
        )
        exact = _add_limbs(
            _multiply_limbs(_constant_limbs(numerator), scaled_variance),
            _multiply_limbs(
                _constant_limbs(denominator), _multiply_limbs(offset, offset)
            ),
            "-",
        )

        scale = f"({self._count} * {_limbs_to_double(self._squares)})"
        estimate = f"{numerator}D * ({scale} - pow({_limbs_to_double(self._total)}, 2)) - {denominator}D * pow({self._rough_offset}, 2)"
        return f"({self._sign(estimate, f'{numerator + denominator}D * {scale}', exact)} >= 0)"

    @property
    def _offset(self) -> _Limbs:
        return _cast_limbs_to_decimal(
            _add_limbs(_multiply_limbs([self._count], self._limbs), self._total, "-")
        )

    @property
    def _rough_offset(self) -> str:
        return f"{self._count} * {self._real} - {_limbs_to_double(self._total)}"

    def _sign(self, estimate: str, magnitude: str, exact: _Limbs) -> str:
        is_close = f"abs({estimate}) <= {ROUNDING_TOLERANCE} * {magnitude}"
        if not self._is_integer:
            return f"if({is_close}, 0, sign({estimate}))"
        return f"if({magnitude} >= {MAX_EXACT_DOUBLE_INT} and {is_close}, {_exact_sign(exact)}, sign({estimate}))"


def _constant_limbs(number: int) -> _Limbs:
    return [
        str(number % LIMB_BASE),
        *(_constant_limbs(number // LIMB_BASE) if number >= LIMB_BASE else ()),
    ]


def _cast_limbs_to_decimal(limbs: _Limbs) -> _Limbs:
    return [f"cast({limb} as decimal(38, 0))" for limb in limbs]


def _add_limbs(left: _Limbs, right: _Limbs, sign: str = "+") -> _Limbs:
    return [
        f"({left_limb} {sign} {right_limb})"
        for left_limb, right_limb in zip_longest(left, right, fillvalue="0")
    ]


def _multiply_limbs(left: _Limbs, right: _Limbs) -> _Limbs:
    products = [[] for _ in range(len(left) + len(right) - 1)]
    for i, left_limb in enumerate(left):
        for j, right_limb in enumerate(right):
            products[i + j].append(f"{left_limb} * {right_limb}")
    return [f"({' + '.join(terms)})" for terms in products]


def _limbs_to_double(limbs: _Limbs) -> str:
    return (
        f"({' + '.join(f'{limb} * {LIMB_BASE**i}D' for i, limb in enumerate(limbs))})"
    )


def _exact_sign(limbs: _Limbs) -> str:
    """Return SQL for the exact sign of ``limbs``, using Horner's rule.

    The accumulator is clamped once it is too large for the remaining limbs to change its sign.
    """
    step = (
        f"greatest(least(leading_part, {10**31}BD), -{10**31}BD) * {LIMB_BASE} + limb"
    )
    zero = "cast(0 as decimal(38, 0))"
    return f"sign(aggregate(array({', '.join(reversed(limbs))}), {zero}, (leading_part, limb) -> {step}))"
