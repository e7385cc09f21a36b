"""SQL expression builders for parsing CSV lines and inferring field types."""

from collections.abc import Sequence

from starsieve.functions.sql import text

# Values treated as null by default, whether quoted or not.
NULL_MARKERS = ("", "NA", "NaN")

# The defaults plus the null markers used by spreadsheets, databases and programming languages.
EXTENDED_NULL_MARKERS = (
    *NULL_MARKERS,
    *("N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A"),
    *("NULL", "null", "None"),
    *("nan", "-nan", "-NaN", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)

# Literals accepted in a boolean column.
BOOLEAN_LITERALS = ("true", "false", "True", "False", "TRUE", "FALSE")

# Candidate types for inference, from narrowest to widest.
INFERRED_TYPES = ("bigint", "decimal(20,0)", "double", "string")

# All repetitions are possessive, so a long malformed line takes linear time and constant stack.
INTEGER = r"[+-]?[0-9]++"
REAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_INFINITY = r"[+-]?(?i:inf(?:inity)?+)"
_UNQUOTED_TEXT = r'[^,"]*+'
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
ANY_FIELD = f'(?:"{_QUOTED_TEXT}"|{_UNQUOTED_TEXT})'
_NEXT_FIELD = f'"?((?<="){_QUOTED_TEXT}|{_UNQUOTED_TEXT})"?,'
_NEXT_RAW_FIELD = f'("{_QUOTED_TEXT}"|[^,]*+),'

# Common numeric formats that cannot overflow and so do not need a try_cast check.
_PLAIN_INTEGER = r"-?[0-9]{1,18}+"
_PLAIN_REAL = r"-?[0-9]{1,18}+\.[0-9]*+"


def matches(value: str, pattern: str) -> str:
    """Return SQL that checks whether a regex matches the entire value."""
    return f"{value} RLIKE " + text(rf"\A{pattern}\z")


def is_well_formed(line: str) -> str:
    """Return SQL that checks that quotes only enclose fields or are doubled in quoted fields."""
    has_valid_quoting = matches(line, f"{ANY_FIELD}(?:,{ANY_FIELD})*+")
    return f"""(NOT contains({line}, '"') OR {has_valid_quoting})"""


def split_well_formed(line: str) -> str:
    """Return SQL that splits a well-formed line into unquoted fields; inner quotes stay escaped."""
    extract_fields_sql = f"regexp_extract_all({line} || ',', {text(_NEXT_FIELD)}, 1)"
    return f"""if(contains({line}, '"'), {extract_fields_sql}, split({line}, ','))"""


def unescape_quotes(field: str) -> str:
    """Return SQL that unescapes doubled quotes in a field."""
    return f"""replace({field}, '""', '"')"""


def parse_fields(line: str) -> str:
    """Return SQL that parses a line into any number of fields, or null if empty or malformed."""
    values_sql = (
        f"transform({split_well_formed(line)}, field -> {unescape_quotes('field')})"
    )
    return f"if({line} != '' AND {is_well_formed(line)}, {values_sql}, NULL)"


def parse_fields_lenient(line: str) -> str:
    """Return SQL that parses any line, treating quotes that do not enclose a field as literals."""
    raw_fields_sql = f"regexp_extract_all({line} || ',', {text(_NEXT_RAW_FIELD)}, 1)"
    is_quoted = (
        f"""startswith(field, '"') AND {matches("field", f'"{_QUOTED_TEXT}"')}"""
    )
    unquoted_sql = unescape_quotes("substr(field, 2, length(field) - 2)")
    values_sql = (
        f"transform({raw_fields_sql}, field -> if({is_quoted}, {unquoted_sql}, field))"
    )
    return f"""if(contains({line}, '"'), {values_sql}, split({line}, ','))"""


def null_if_missing(field: str, null_markers: Sequence[str]) -> str:
    """Return SQL that replaces a field with null if it exactly matches a null marker."""
    return (
        f"if({field} IN ({', '.join(map(text, null_markers))}), NULL, {field})"
        if null_markers
        else field
    )


def infer_type_index(field: str, with_infinity: bool = False) -> str:
    """Return SQL for the `INFERRED_TYPES` index of a field's narrowest type, or null if null."""
    is_integer = matches(field, INTEGER)
    is_infinite = matches(field, _INFINITY) if with_infinity else "false"
    return f"""
        CASE WHEN {field} IS NULL THEN NULL
             WHEN contains({field}, '.') AND {matches(field, _PLAIN_REAL)} THEN 2
             WHEN {matches(field, _PLAIN_INTEGER)} THEN 0
             WHEN {is_integer} AND try_cast({field} AS bigint) IS NOT NULL THEN 0
             WHEN {is_integer} AND try_cast({field} AS decimal(20,0)) IS NOT NULL THEN 1
             WHEN {matches(field, REAL)} AND abs(try_cast({field} AS double)) < double('inf') THEN 2
             WHEN {is_infinite} THEN 2
             ELSE 3 END"""


def widest_type(field: str, with_infinity: bool = False) -> str:
    """Return a SQL aggregate for the widest inferred type, or double if there are no values."""
    type_names = ", ".join(map(text, INFERRED_TYPES))
    return f"coalesce(elt(max({infer_type_index(field, with_infinity)}) + 1, {type_names}), 'double')"


def exported_type(field: str) -> str:
    """Like `widest_type`, but infer double for infinity and boolean for all-boolean columns."""
    is_boolean = f"every({field} IN ({', '.join(map(text, BOOLEAN_LITERALS))}))"
    return f"if({is_boolean}, 'boolean', {widest_type(field, with_infinity=True)})"
