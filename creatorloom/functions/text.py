"""Text cleaning expressions. Nulls propagate unless documented otherwise."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from creatorloom.functions.expressions import ColumnOrName

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Java regexes for cleaning captions, bios and titles.
SPACE = r"\p{IsWhite_Space}"
WORD_CHARACTERS = r"\p{L}\p{N}_"
EMOJI = r"[\x{1F000}-\x{1FAFF}\x{2600}-\x{27BF}\x{FE0F}\x{200D}]"
MENTION = rf"@[{WORD_CHARACTERS}]+"
URL = r"(?:http|www)\P{IsWhite_Space}+"
HASHTAG = rf"#([{WORD_CHARACTERS}]+)"
MENTIONED_ACCOUNT = r"@([A-Za-z0-9_.]*[A-Za-z0-9_])"

MAX_TEXT_LENGTH = 65_535


def trimmed(text: ColumnOrName) -> Column:
    """Remove Unicode whitespace from both ends; Spark's built-in ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalised(text: ColumnOrName) -> Column:
    """Normalise a handle for comparison by trimming and lowercasing it."""
    return F.lower(trimmed(text))


def null_if_empty(text: ColumnOrName) -> Column:
    """Like ``nullif(text, '')``, but avoids evaluating an expensive ``text`` twice."""
    return F.get(F.array_remove(F.array(text), ""), 0)


def empty_if_null(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def without_leading_at(text: ColumnOrName) -> Column:
    return delete(text, "^@+")


def without_trailing_slashes(text: ColumnOrName) -> Column:
    return delete(text, r"/(?<!//)/*+\z")


def any_char_pattern(characters: str) -> str:
    """Build a regex character class that matches any of ``characters`` literally."""
    return f"[{re.escape(characters)}]"


def delete(text: ColumnOrName, *patterns: str) -> Column:
    """Delete the matches of all ``patterns`` in one pass over the text."""
    return F.regexp_replace(text, "|".join(patterns), "")


def replace_with_space(text: ColumnOrName, *patterns: str) -> Column:
    """Replace each match of any of ``patterns`` with a single space."""
    return F.regexp_replace(text, "|".join(patterns), " ")


def to_single_line(text: ColumnOrName, max_length: int = MAX_TEXT_LENGTH) -> Column:
    """Trim, collapse whitespace and truncate to ``max_length``. Null becomes ''."""
    return F.substring(
        replace_with_space(trimmed(empty_if_null(text)), f"{SPACE}+"), 1, max_length
    )


def hashtags(text: ColumnOrName) -> Column:
    """Extract the distinct hashtags, lowercased and without the ``#``."""
    return _distinct_matches(text, HASHTAG)


def mentioned_accounts(text: ColumnOrName) -> Column:
    """Extract the distinct ``@``-mentioned account names, lowercased and without trailing dots."""
    return _distinct_matches(text, MENTIONED_ACCOUNT)


def words(text: ColumnOrName) -> Column:
    """Tokenise the lowercased text into distinct words. Null yields an empty array."""
    lowercased = F.lower(empty_if_null(text))
    return F.array_distinct(
        F.regexp_extract_all(lowercased, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def _distinct_matches(text: ColumnOrName, pattern: str) -> Column:
    # Lowercase after matching, because lowercasing can change what counts as a letter.
    return F.array_distinct(
        F.transform(F.regexp_extract_all(text, F.lit(pattern), 1), F.lower)
    )
