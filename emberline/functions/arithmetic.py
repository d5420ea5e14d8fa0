"""Arithmetic expressions that use null as the only missing value."""

from collections.abc import Mapping, Sequence

from emberline.functions.text import sql_literal

# Digits beyond the ninth decimal of a score are floating-point noise.
DENOISE_DIGITS = 9


def finite_or_null(value: str) -> str:
    """Return ``value``, or null if it is NaN or infinite."""
    # Modulo infinity leaves finite numbers unchanged and turns infinite ones into NaN, so an
    # expensive operand is evaluated only once.
    return f"nanvl(({value}) % double('inf'), NULL)"


def spread(left: str, right: str) -> str:
    """Return ``left - right``, as in a yield curve or bull-bear spread."""
    return f"(({left}) - ({right}))"


def invert(signal: str) -> str:
    """Negate a signal before ranking, so that higher values mean a higher heat score."""
    return f"(0 - ({signal}))"


def relative_change(new: str, old: str) -> str:
    """Return ``new / old - 1``, or null if ``old`` is zero."""
    return f"(try_divide({new}, {old}) - 1)"


def all_present(values: Sequence[str]) -> str:
    """Check whether all ``values`` are non-null."""
    return "(" + " AND ".join(f"{value} IS NOT NULL" for value in values) + ")"


def count_present(values: Sequence[str]) -> str:
    """Count the non-null ``values``."""
    return "(" + " + ".join(f"int({value} IS NOT NULL)" for value in values) + ")"


def row_mean(values: Sequence[str]) -> str:
    """Return the row-wise mean of the non-null ``values``, or null if all are null."""
    total = " + ".join(f"coalesce({value}, 0D)" for value in values)
    return f"try_divide({total}, {count_present(values)})"


def weighted_sum(weights: Mapping[str, float]) -> str:
    """Return the weighted sum, added in the given order, or null if any value is null."""
    terms = (
        f"({value}) * {sql_literal(float(weight))}" for value, weight in weights.items()
    )
    return "(" + " + ".join(terms) + ")"


def squared_distance(left: Sequence[str], right: Sequence[str]) -> str:
    """Return the squared Euclidean distance between two coordinate vectors."""
    diffs = [spread(a, b) for a, b in zip(left, right, strict=True)]
    return "(" + " + ".join(f"{diff} * {diff}" for diff in diffs) + ")"


def round_half_even(value: str, digits: int) -> str:
    """Round ``value`` half to even at ``digits`` decimal places, never returning negative zero."""
    return f"(rint(({value}) * 1e{digits}) / 1e{digits} + 0D)"


def denoise_float(value: str) -> str:
    """Round away floating-point noise in ``value``, so that 59.99999999999999 becomes 60."""
    return round_half_even(value, DENOISE_DIGITS)


def round_denoised(value: str, digits: int) -> str:
    """Remove floating-point noise from ``value``, then round the resulting decimal half to even."""
    scaled_value = f"rint(({value}) * 1e{DENOISE_DIGITS})"
    return f"(rint({scaled_value} / 1e{DENOISE_DIGITS - digits}) / 1e{digits})"
