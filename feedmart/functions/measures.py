"""Exact decimal arithmetic and aggregate expressions for warehouse measures."""

from feedmart.schemas import VALUE

# Line value at the purchase and sales list prices. Despite its name, the euro value is in the line's own currency.
LOCAL_VALUE = f"CAST(qty * list_price_purchase AS {VALUE})"
EURO_VALUE = f"CAST(qty * list_price_sales AS {VALUE})"


def exact_add(left: str, right: str) -> str:
    """Add two measures, casting to precision 37 first because Spark would drop a decimal place at precision 38."""
    return f"CAST({left} AS decimal(37,7)) + CAST({right} AS decimal(37,7))"


def plain_sum(addend: str, kind: str) -> str:
    """Sum the non-null values, returning null if there are none."""
    return f"CAST(sum({addend}) AS {kind})"


def total(addend: str, kind: str) -> str:
    """Sum the non-null values, returning 0 if there are none."""
    return f"CAST(coalesce(sum({addend}), 0) AS {kind})"


def strict_sum(addend: str, kind: str) -> str:
    """Sum the values, returning null if any is null so that a partial sum is never mistaken for a complete total."""
    return f"IF(count({addend}) = count(*), {plain_sum(addend, kind)}, NULL)"


def sum_positive(addend: str, kind: str) -> str:
    """Sum the positive values."""
    return total(f"greatest({addend}, 0)", kind)


def sum_negative_abs(addend: str, kind: str) -> str:
    """Sum the negative values and return the absolute value."""
    return sum_positive(f"-({addend})", kind)


def safe_ratio(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null unless the denominator is positive."""
    return f"IF({denominator} > 0, CAST({numerator} AS double) / CAST({denominator} AS double), NULL)"
