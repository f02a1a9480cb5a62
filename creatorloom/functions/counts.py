"""Counts written as text: '2.5M+ followers', '136.6K' or a quoted JSON number."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from creatorloom.functions import text
from creatorloom.functions.expressions import ColumnOrName, as_column

# Multiplier for each suffix of an abbreviated count.
SUFFIX_MULTIPLIERS = "map('', 1e0, 'k', 1e3, 'm', 1e6, 'b', 1e9)"


def label_count(label: ColumnOrName, whole_word_suffix: bool = False) -> Column:
    """The number in a free-text label such as '2.5M+ followers'.

    Commas and plus signs are ignored, and white space may precede the suffix. Any k, m or b is
    taken as a suffix, so '10 members' is ten million unless ``whole_word_suffix`` is set.
    """
    suffix = r"[kmb](?!\p{L})" if whole_word_suffix else "[kmb]"
    return _parse_first_number(
        text.delete(F.lower(label), "[,+]"), f"([0-9.]+){text.SPACE}*({suffix})?"
    )


def counter_count(counter: ColumnOrName) -> Column:
    """Parse a page counter such as '136.6K'. The suffix must directly follow the number."""
    return _parse_first_number(
        F.replace(F.lower(counter), F.lit(",")), "([0-9.]+)([kmb])?"
    )


def quoted_count(count: ColumnOrName) -> Column:
    """Parse a count sent as a JSON string: 0 if missing, null if not a 64-bit decimal integer."""
    count = as_column(count)
    return F.when(F.isnull(count), 0).when(
        count.rlike(r"^[+-]?[0-9]+\z"), count.try_cast("bigint")
    )


def _parse_first_number(content: Column, pattern: str) -> Column:
    """Parse the first sequence of digits and dots as a double, scale by its suffix and truncate.

    Returns 0 if there is no match, and null if the match is not a number or overflows a bigint.
    """
    content = F.concat_ws(";", content, F.lit("0"))
    number = F.regexp_extract(content, pattern, 1).try_cast("double")
    multiplier = F.element_at(
        F.expr(SUFFIX_MULTIPLIERS), F.regexp_extract(content, pattern, 2)
    )
    # The cast clamps exactly 2^63 to the maximum bigint. No other double casts to that value,
    # so treat it as overflow.
    return F.nullif((number * multiplier).try_cast("bigint"), F.lit(2**63 - 1))
