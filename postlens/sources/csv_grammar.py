"""Non-backtracking regular expressions for CSV fields and lines that behave identically in Java and Python."""

from postlens.sources.layouts import Layout

# The content of a quoted field, where quotes are escaped by doubling.
QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'


def field_pattern(layout: Layout) -> str:
    """Return a regex for one field, including any text after its closing quote. Only a leading quote starts quoting."""
    return rf'(?:"{QUOTED_CONTENT_PATTERN}"|(?!"))[^{layout.separator}\r\n]*+'


def line_pattern(layout: Layout, max_separators: int | str = "") -> str:
    """Return a regex for one record, excluding its line terminator."""
    return f"{field_pattern(layout)}(?:{layout.separator}{field_pattern(layout)}){{0,{max_separators}}}+"


def lines_pattern(layout: Layout, max_separators: int | str) -> str:
    """Return a regex for zero or more consecutive complete lines, including blank lines."""
    return rf"(?:{line_pattern(layout, max_separators)}[\r\n]++)*+"
