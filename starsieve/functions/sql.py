"""Quote and escape identifiers and literals for use in SQL expressions."""


def quote(name: str) -> str:
    """Quote a column name so that dots, spaces and keywords are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Format a value as an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def number(value: float | None) -> str:
    """Format a value as a SQL double literal without loss of precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"
