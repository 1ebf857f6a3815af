"""Exact number parsing that avoids floating-point precision loss."""

JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Numbers that can be cast correctly and cheaply. A cast rejects zero with a large exponent, and
# an extreme exponent triggers slow arbitrary-precision arithmetic.
_SIMPLE_NUMBER = r"\A-?(0(\.[0-9]+)?|[1-9][0-9]*(\.[0-9]+)?([eE][+-]?[0-9]{1,2})?)\z"

# Euclid's algorithm needs at most this many steps for 64-bit integers.
MAX_GCD_STEPS = 92


def parse_json_number(text: str, data_type: str) -> str:
    """Parse a JSON number string as ``data_type``, rounding half away from zero.

    Invalid or out-of-range values return null.
    """
    # For numbers outside _SIMPLE_NUMBER, the double is used only to detect underflow or overflow.
    magnitude = f"abs(try_cast({text} AS double))"
    castable = f"""
        CASE WHEN {text} RLIKE r'{_SIMPLE_NUMBER}' THEN {text}
             WHEN {magnitude} < 1e40 AND {text} RLIKE r'{JSON_NUMBER}'
             THEN if({magnitude} < 1e-40, '0', {text}) END"""
    is_integral = data_type in ("tinyint", "smallint", "int", "bigint")
    rounded = f"try_cast({castable} AS decimal(20,0))" if is_integral else castable
    return f"try_cast({rounded} AS {data_type})"


def has_fraction(text: str) -> str:
    """Check a JSON number string for a fraction: true for 1.25E1, false for 12.0 or 1.2E1."""
    mantissa = f"substring_index(translate({text}, 'E', 'e'), 'e', 1)"
    exponent = f"coalesce(double(nullif(regexp_extract({text}, r'[eE](.*)'), '')), 0)"
    scale = f"length(regexp_extract({mantissa}, r'\\.(.*)'))"
    trailing_zeros = f"length(regexp_extract(replace({mantissa}, '.'), r'(0*)\\z'))"
    exact_check = (
        f"{mantissa} RLIKE '[1-9]' AND {scale} - {trailing_zeros} > {exponent}"
    )
    # With up to 15 digits and no negative exponent, a double is precise enough and much faster.
    fits_double = (
        f"length(substring_index({text}, 'E', 1)) <= 16 AND NOT contains({text}, '-')"
    )
    return f"if({fits_double}, double(nullif({text}, '')) % 1 != 0, {exact_check})"


def greatest_common_divisor(numbers: str) -> str:
    """Return the greatest common divisor of an array of positive integers."""
    euclid_step = (
        "if(pair.b = 0, pair, named_struct('a', pair.b, 'b', pair.a % pair.b))"
    )
    pairwise_gcd = (
        f"aggregate(sequence(1, {MAX_GCD_STEPS}), named_struct('a', number, 'b', so_far),"
        f" (pair, step_no) -> {euclid_step}, pair -> pair.a)"
    )
    return f"aggregate({numbers}, 0L, (so_far, number) -> {pairwise_gcd})"
