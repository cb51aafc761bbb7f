"""Order-independent summation of monetary amounts.

Floating-point addition rounds at every step, so -0.7 - 0.2 - 0.1 equals -1 only in some orders.
Whole numbers sum exactly, so each amount is split into whole units and millionths that are summed
separately, at a fraction of the cost of decimals. Very large or higher-precision amounts go into a
third, ordinary floating-point sum, which avoids truncation and overflow.
"""

PARTS = ("units", "millionths", "rest")


def parts_sql(amount: str) -> dict[str, str]:
    """Return SQL expressions that split a double into PARTS; each is 0 for a null amount."""
    scaled = f"rint({amount} * 1e6)"
    fits_fixed_point = f"abs({amount}) < 1e9 AND {scaled} / 1e6 = {amount}"
    return {
        "units": f"IF({fits_fixed_point}, rint({amount}), 0)",
        "millionths": f"IF({fits_fixed_point}, {scaled} - rint({amount}) * 1e6, 0)",
        "rest": f"IF({fits_fixed_point}, 0, nvl({amount}, 0))",
    }


def total_sql(units: str, millionths: str, rest: str) -> str:
    """Return a SQL expression that combines the summed parts into a total."""
    return f"(({units} * 1e6 + {millionths}) / 1e6 + {rest})"
