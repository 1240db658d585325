"""Column expressions for parsing lines of sensor CSV files.

Spark's CSV reader applies one header and one encoding to a whole directory and matches columns by position.
Sensor exports vary in header, encoding and column order, so they are read as text and parsed with these expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hostweave.functions.labels import WHITE_SPACE

# Field values that are parsed as null.
NULL_TOKENS = ("", "NA", "NaN", "null", "Infinity", "-Infinity")

# Header alias -> standard column name.
HEADER_ALIASES = {
    "source_ip": "src_ip",
    "source_port": "src_port",
    "destination_ip": "dst_ip",
    "destination_port": "dst_port",
    "timestamp": "time_text",
}

_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?'

# Checked before casting: Spark accepts Java literals such as "12f" and "0x1p3", and incurs the cost of an exception
# on any other non-numeric string.
_DECIMAL_PATTERN = r"\A\s*+[+-]?+[0-9.][0-9.eE+-]*+\s*+\z"


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, ignoring quoted commas. An unclosed quote extends to the end of the line."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",((?:{_QUOTED_FIELD_PATTERN})?[^,]*)"), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    prefix_pattern = rf"\A{_QUOTED_FIELD_PATTERN}"
    unescaped = F.replace(
        F.regexp_extract(field, prefix_pattern, 1), F.lit('""'), F.lit('"')
    )
    unquoted = F.concat(unescaped, F.regexp_replace(field, prefix_pattern, ""))
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def parse_header_fields(line: Column) -> Column:
    """Split a header line into fields and trim surrounding whitespace."""
    return F.transform(
        split_fields(line), lambda field: F.btrim(field, F.lit(WHITE_SPACE))
    )


def standard_name(header_text: Column) -> Column:
    """Normalize a header to a column name: lowercase it, replace non-alphanumeric runs with ``_``, resolve aliases."""
    name = F.regexp_replace(F.lower(header_text), "[^a-z0-9]+", "_")
    aliases = F.create_map(
        *(F.lit(text) for pair in HEADER_ALIASES.items() for text in pair)
    )
    return F.coalesce(F.try_element_at(aliases, name), name)


def suffix_duplicate_names(names: Column) -> Column:
    """Suffix duplicate names in an array: ``_1`` for the second occurrence, ``_2`` for the third and so on."""

    def add_suffix(name: Column, index: Column) -> Column:
        prior_count = index - F.size(F.array_remove(F.slice(names, 1, index), name))
        return F.when(prior_count == 0, name).otherwise(
            F.concat(name, F.lit("_"), prior_count.cast("string"))
        )

    return F.transform(names, add_suffix)


def cast_field_sql(field: str, data_type: str) -> str:
    """Return SQL that casts a field to ``string``, ``int`` or ``double``, with null for missing or invalid values.

    Values that overflow a double become infinite.
    """
    if data_type == "string":
        return f"if({field} IN {NULL_TOKENS}, NULL, {field})"
    return f"CASE WHEN {field} = '0' THEN 0 WHEN {field} RLIKE r'{_DECIMAL_PATTERN}' THEN try_cast({field} AS {data_type}) END"
