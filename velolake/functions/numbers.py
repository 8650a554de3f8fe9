"""Exact rounding and number formatting."""

GRID_DEGREES = 0.001


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Divide an integer by a count using integer arithmetic, rounding half away from zero. Null if the count is 0."""
    half = f"(({denominator}) div 2)"
    return f"((({numerator}) + if(({numerator}) < 0, -{half}, {half})) div nullif({denominator}, 0))"


def is_finite(value: str) -> str:
    """Check that a value is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return f"(abs({value}) < double('inf'))"


def grid_cell(degrees: str, cell_degrees: float = GRID_DEGREES) -> str:
    """Return the index of the nearest grid line, rounding half to even, or null for a non-finite coordinate."""
    return f"try_cast(rint({degrees} / {cell_degrees}D) AS bigint)"


def round_coordinate(value: str) -> str:
    """Round a coordinate to the precision used in GeoJSON output."""
    return f"try_cast({value} AS decimal(18, 9))"


def plain_text(decimal: str) -> str:
    """Format a decimal without an exponent, trailing zeros or a trailing decimal point."""
    return f"format_number({decimal}, '0.#########')"
