"""Quoting and escaping of identifiers and string literals for Spark SQL expressions."""

from collections.abc import Iterable


def quote_name(name: str) -> str:
    """Quote a column name as a SQL identifier; names from file headers may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def make_unique_name(existing_names: Iterable[str], base_name: str) -> str:
    """Generate a temporary column name that does not collide with ``existing_names``, ignoring case."""
    used_names = {column.lower() for column in existing_names}
    name = f"_{base_name}"
    while name.lower() in used_names:
        name = f"_{name}"
    return name


def deduplicate_names(
    labels: Iterable[str], existing_names: Iterable[str] = ()
) -> list[str]:
    """Add a numeric suffix to labels that are empty or collide with each other or ``existing_names``, ignoring case."""
    unique_names = []
    used_names = {name.lower() for name in existing_names}
    for label in labels:
        name, suffix = label, 1
        while not name or name.lower() in used_names:
            suffix += 1
            name = f"{label} ({suffix})"
        used_names.add(name.lower())
        unique_names.append(name)
    return unique_names


def quote_string_literals(values: Iterable[str]) -> str:
    """Format ``values`` as a comma-separated list of escaped SQL string literals."""
    return ", ".join(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )
