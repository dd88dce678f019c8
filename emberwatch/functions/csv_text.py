"""Strict parsing of single-line CSV records.

Spark's CSV reader silently repairs unescaped quotes and applies one header to all files. Splitting
lines with these expressions lets a job detect malformed lines and use each file's own header, in
a single splittable scan.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers prevent a regex stack overflow on long fields.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|[^,"]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_CONTENT_AFTER_COMMA = rf',"?+((?<="){_QUOTED_CONTENT}|[^,]*+)'


def split_record(line: Column) -> Column:
    """Split a record into raw fields for ``field_text``; null if its quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CONTENT_AFTER_COMMA), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD), raw_fields
    )


def field_text(raw_field: Column) -> Column:
    """Unescape doubled quotes in a raw field; null if the field is empty."""
    return F.when(raw_field != "", F.replace(raw_field, F.lit('""'), F.lit('"')))


def header_names(header_line: Column) -> Column:
    """Parse column names from a header line; null if it is missing or its quoting is malformed."""
    return F.transform(split_record(header_line), field_text)
