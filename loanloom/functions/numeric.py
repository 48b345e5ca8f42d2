"""SQL expression builders for arithmetic. An undefined result is null, never NaN, infinite or an error."""


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    return f"if(abs({value}) < double('inf'), {value}, null)"


def floor_mod(dividend: str, divisor: str) -> str:
    """Return the remainder with the divisor's sign, which neither ``%`` nor ``pmod`` guarantees."""
    remainder = f"try_mod({dividend}, {divisor})"
    return f"if(sign({remainder}) * sign({divisor}) < 0, {remainder} + {divisor}, {remainder})"


def equal(left: str, right: str) -> str:
    """Test for equality, comparing as strings if either side is a string to avoid an implicit numeric cast."""
    is_string = f"'string' in (typeof({left}), typeof({right}))"
    return f"if({is_string}, string({left}) = string({right}), {left} = {right})"


def indicator(value: str, expected: str) -> str:
    """Return 1.0 where ``value`` equals ``expected`` and 0.0 otherwise, including for nulls."""
    return f"if({equal(value, expected)}, 1D, 0D)"
