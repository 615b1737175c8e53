"""Column expressions for parsing the fields of a CSV line.

`from_csv` requires the field count up front and repairs malformed quoting heuristically. Columns
vary by sender, and a bad repair could record an incorrect sale, so lines are split with a regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.money import MISSING_VALUE_MARKERS

# Possessive quantifiers never backtrack, so long lines match in linear time without stack growth.
_QUOTED = r'(?<=")(?:[^"]++|"")*+(?=")'
_BARE = r'(?<!")[^",]*+(?!")'

# Matches a field and its comma right after the previous match, capturing the unquoted text.
_NEXT_FIELD = rf'\G"?+({_QUOTED}|{_BARE})"?+,'

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields, leaving inner quotes escaped. Return null for malformed quoting.

    Matching stops at a malformed field, so the line is valid if an appended sentinel is reached.
    """
    fields = F.regexp_extract_all(F.concat(line, F.lit(",\n,")), F.lit(_NEXT_FIELD))

    def strip_sentinel(matches: Column) -> Column:
        is_valid = F.try_element_at(matches, F.lit(-1)) == "\n"
        return F.when(is_valid, F.slice(matches, 1, F.size(matches) - 1))

    # Bind the fields to a lambda variable so they are evaluated once rather than per reference.
    return F.transform(F.array(fields), strip_sentinel)[0]


def field_text(field: Column) -> Column:
    """Unescape a field from `split_fields` without trimming. Missing-value markers become null."""
    return F.when(
        ~field.isin(*MISSING_VALUE_MARKERS), F.replace(field, F.lit('""'), F.lit('"'))
    )


def parse_value(text: Column, data_type: str) -> Column:
    """Cast text to `data_type`, or null if invalid. Integers allow only a sign and digits."""
    if data_type in ("int", "bigint"):
        return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    return text.try_cast(data_type)
