"""DuckDB SQL equivalents of shared column expressions, used to compute expected results across domains."""


def month_key(timestamp: str) -> str:
    return f"strftime({timestamp}, '%Y%m')::INTEGER"


def round_half_away(numerator: str, denominator: str) -> str:
    """Return SQL that rounds a ratio of integers to the nearest integer, with ties away from zero."""
    n = f"({numerator})::HUGEINT"
    d = f"nullif({denominator}, 0)"
    return f"(sign({n}) * (abs({n}) // {d} + (2 * (abs({n}) % {d}) >= {d})::INTEGER))"


def round_half_even(numerator: str, denominator: str) -> str:
    """Return SQL that rounds a ratio of integers to the nearest integer, with ties to even."""
    n = f"({numerator})::HUGEINT"
    d = f"nullif({denominator}, 0)"
    return f"(sign({n}) * (abs({n}) // {d} + (2 * (abs({n}) % {d}) + (abs({n}) // {d}) % 2 > {d})::INTEGER))"


def readable_size(value: str) -> str:
    return _format_with_units(
        value, 1024, [" B", " KiB", " MiB", " GiB", " TiB", " PiB", " EiB"]
    )


def readable_quantity(value: str) -> str:
    return _format_with_units(
        value, 1000, ["", " thousand", " million", " billion", " trillion"]
    )


def _format_with_units(value: str, base: int, units: list[str]) -> str:
    powers = [base**power for power in range(len(units))]
    unit_index = " + ".join(
        ["1", *(f"({value} >= {power})::INTEGER" for power in powers[1:])]
    )
    hundredths = round_half_even(f"100 * {value}::HUGEINT", f"{powers}[{unit_index}]")
    return f"({hundredths}::DECIMAL(30, 0) * 0.01)::VARCHAR || {units}[{unit_index}]"
