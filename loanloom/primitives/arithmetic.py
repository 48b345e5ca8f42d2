"""Mathematical, comparison and logical transforms. Null operands, division by zero and overflow return null."""

from __future__ import annotations

from loanloom.functions.numeric import equal, floor_mod, indicator
from loanloom.logical_types import (
    ANY_CATEGORY,
    ANY_TIME,
    ANY_VALUE,
    BOOLEAN,
    NUMERIC,
    TIME_INDEX,
)
from loanloom.primitives.transform_kinds import Transform

_UNARY_NUMERIC = (NUMERIC,)
_BINARY_NUMERIC = (NUMERIC, NUMERIC)
_BINARY_BOOLEAN = (BOOLEAN, BOOLEAN)
_COMPARABLE = NUMERIC | ANY_CATEGORY
_ZERO_VALUE_PARAMS = {"value": 0}
_UNIT_VALUE_PARAMS = {"value": 1}

MATH = (
    Transform(
        "absolute", _UNARY_NUMERIC, NUMERIC, "if({0} < 0, try_subtract(0, {0}), {0})"
    ),
    Transform("negate", _UNARY_NUMERIC, NUMERIC, "try_subtract(0, {0})"),
    Transform("square_root", _UNARY_NUMERIC, NUMERIC, "sqrt({0})"),
    Transform("natural_logarithm", _UNARY_NUMERIC, NUMERIC, "ln({0})"),
    Transform("sine", _UNARY_NUMERIC, NUMERIC, "sin({0})"),
    Transform("cosine", _UNARY_NUMERIC, NUMERIC, "cos({0})"),
    Transform("tangent", _UNARY_NUMERIC, NUMERIC, "tan({0})"),
)

COLUMN_ARITHMETIC = (
    Transform(
        "add_numeric", _BINARY_NUMERIC, NUMERIC, "try_add({0}, {1})", commutative=True
    ),
    Transform("subtract_numeric", _BINARY_NUMERIC, NUMERIC, "try_subtract({0}, {1})"),
    Transform(
        "multiply_numeric",
        _BINARY_NUMERIC,
        NUMERIC,
        "try_multiply({0}, {1})",
        commutative=True,
    ),
    Transform(
        "divide_numeric", _BINARY_NUMERIC, NUMERIC, "try_divide(double({0}), {1})"
    ),
    Transform("modulo_numeric", _BINARY_NUMERIC, NUMERIC, floor_mod("{0}", "{1}")),
)

SCALAR_ARITHMETIC = (
    Transform(
        "add_numeric_scalar",
        _UNARY_NUMERIC,
        NUMERIC,
        "try_add({0}, {value})",
        _ZERO_VALUE_PARAMS,
    ),
    Transform(
        "subtract_numeric_scalar",
        _UNARY_NUMERIC,
        NUMERIC,
        "try_subtract({0}, {value})",
        _ZERO_VALUE_PARAMS,
    ),
    Transform(
        "multiply_numeric_scalar",
        _UNARY_NUMERIC,
        NUMERIC,
        "try_multiply({0}, {value})",
        _UNIT_VALUE_PARAMS,
    ),
    Transform(
        "divide_numeric_scalar",
        _UNARY_NUMERIC,
        NUMERIC,
        "try_divide(double({0}), {value})",
        _UNIT_VALUE_PARAMS,
    ),
    Transform(
        "modulo_numeric_scalar",
        _UNARY_NUMERIC,
        NUMERIC,
        floor_mod("{0}", "{value}"),
        _UNIT_VALUE_PARAMS,
    ),
    Transform(
        "scalar_subtract_numeric_feature",
        _UNARY_NUMERIC,
        NUMERIC,
        "try_subtract({value}, {0})",
        _ZERO_VALUE_PARAMS,
    ),
    Transform(
        "divide_by_feature",
        _UNARY_NUMERIC,
        NUMERIC,
        "try_divide(double({value}), {0})",
        _UNIT_VALUE_PARAMS,
    ),
    Transform(
        "modulo_by_feature",
        _UNARY_NUMERIC,
        NUMERIC,
        floor_mod("{value}", "{0}"),
        _UNIT_VALUE_PARAMS,
    ),
)

_COMPARISON_OPERATORS = {
    "greater_than": ">",
    "greater_than_equal_to": ">=",
    "less_than": "<",
    "less_than_equal_to": "<=",
}

COMPARISONS = (
    *(
        Transform(
            name,
            (NUMERIC | ANY_TIME,) * 2,
            BOOLEAN,
            f"{{0}} {operator} {{1}}",
            alike=True,
        )
        for name, operator in _COMPARISON_OPERATORS.items()
    ),
    *(
        Transform(
            f"{name}_scalar",
            _UNARY_NUMERIC,
            BOOLEAN,
            f"{{0}} {operator} {{value}}",
            _ZERO_VALUE_PARAMS,
        )
        for name, operator in _COMPARISON_OPERATORS.items()
    ),
    Transform(
        "equal",
        (_COMPARABLE | ANY_TIME,) * 2,
        BOOLEAN,
        equal("{0}", "{1}"),
        commutative=True,
        alike=True,
    ),
    Transform(
        "not_equal",
        (_COMPARABLE | ANY_TIME,) * 2,
        BOOLEAN,
        f"not {equal('{0}', '{1}')}",
        commutative=True,
        alike=True,
    ),
    Transform(
        "equal_scalar",
        (_COMPARABLE,),
        BOOLEAN,
        equal("{0}", "{value}"),
        _ZERO_VALUE_PARAMS,
    ),
    Transform(
        "not_equal_scalar",
        (_COMPARABLE,),
        BOOLEAN,
        f"not {equal('{0}', '{value}')}",
        _ZERO_VALUE_PARAMS,
    ),
)

_IS_IN_SQL = (
    f"if({{0}} is null, null, exists({{values}}, listed -> {equal('{0}', 'listed')}))"
)

LOGIC = (
    Transform("and", _BINARY_BOOLEAN, BOOLEAN, "{0} and {1}", commutative=True),
    Transform("or", _BINARY_BOOLEAN, BOOLEAN, "{0} or {1}", commutative=True),
    Transform("not", (BOOLEAN,), BOOLEAN, "not {0}"),
    Transform(
        "multiply_boolean", _BINARY_BOOLEAN, BOOLEAN, "{0} and {1}", commutative=True
    ),
    Transform(
        "multiply_numeric_boolean", (NUMERIC, BOOLEAN), NUMERIC, "{0} * int({1})"
    ),
    Transform("is_null", (ANY_VALUE | TIME_INDEX,), BOOLEAN, "{0} is null"),
    Transform("isin", (_COMPARABLE,), BOOLEAN, _IS_IN_SQL, {"values": ()}),
    Transform(
        "null_safe_flag",
        (ANY_CATEGORY,),
        NUMERIC,
        indicator("{0}", "{value}"),
        _UNIT_VALUE_PARAMS,
    ),
)

ALL = (*MATH, *COLUMN_ARITHMETIC, *SCALAR_ARITHMETIC, *COMPARISONS, *LOGIC)
