"""Formatting of numbers and names for reports and notifications."""

from __future__ import annotations


def shown(name: str) -> str:
    """Format a name for display, rendering null as ``None``."""
    return f"coalesce({name}, 'None')"


def whole(value: str) -> str:
    """Truncate a double and format it as an integer string, even beyond the bigint range."""
    return (
        f"coalesce(string(try_cast({value} AS bigint)), format_string('%.0f', {value}))"
    )


def one_decimal(value: str) -> str:
    """Format a double to one decimal place. Only exact ties round to even, and negative zero keeps its sign.

    ``bround`` uses the shortest decimal representation, so it treats 2.45 as a tie although the stored
    value is slightly larger. Since 10v = 8v + 2v and both terms are exact, the rounding error of the sum
    can be recovered and used to break these apparent ties.
    """
    magnitude = f"abs({value})"
    scaled = f"({magnitude} * 10D)"
    rounding_error = f"({magnitude} * 2D - ({scaled} - {magnitude} * 8D))"
    tenths = f"bigint(rint({scaled} + IF(abs({scaled} - rint({scaled})) = 0.5D, sign({rounding_error}) * 0.25D, 0D)))"
    sign = f"IF({value} < 0 OR {value} = 0 AND string({value}) = '-0.0', '-', '')"
    return f"IF({magnitude} < 1e14D, concat({sign}, string({tenths} * 0.1BD)), format_string('%.1f', {value}))"


def minutes_and_seconds(seconds: str) -> str:
    """Format a duration like ``2m 5s``, rounding both parts down."""
    remainder = f"pmod({seconds}, 60D)"
    return f"concat({whole(f'rint(({seconds} - {remainder}) / 60)')}, 'm ', {whole(remainder)}, 's')"


def escape_markup(text: str) -> str:
    """Escape text for use as HTML or SVG element content."""
    return f"replace(replace(replace({text}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"


def choice_at(choices: tuple[str, ...], position: str) -> str:
    """Return the element of ``choices`` at a 1-based position."""
    return f"element_at(array({', '.join(map(quoted, choices))}), {position})"


def quoted(text: str) -> str:
    """Escape and quote a Python string as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def format_template(template: str, *values: str) -> str:
    """Replace each ``{}`` in ``template`` with the corresponding expression, cast to a string."""
    prefix, *suffixes = template.split("{}")
    parts = [quoted(prefix)]
    for value, suffix in zip(values, suffixes, strict=True):
        parts += [f"string({value})", quoted(suffix)]
    return f"concat({', '.join(parts)})"


def concat_ordered(text: str, sort_key: str, separator: str = "\n") -> str:
    """Build an aggregate that concatenates non-null strings in ``sort_key`` order. Only for small, bounded groups."""
    entry = f"IF({text} IS NULL, NULL, struct({sort_key} AS place, {text} AS text))"
    return f"array_join(sort_array(collect_list({entry})).text, {quoted(separator)})"
