"""Extract handles and ids from URLs. Each extractor returns null if the URL contains none."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from creatorloom.functions import text
from creatorloom.functions.expressions import ColumnOrName

# First path segments of Instagram URLs that don't point to a profile.
NON_PROFILE_PATHS = ("p", "explore", "reel", "tv")


def instagram_handle(href: ColumnOrName, host: str) -> Column:
    """Extract the raw first path segment of a URL that contains ``host`` anywhere.

    The URL is not cleaned: a query string stays in the handle, and a redirect yields a host name.
    """
    segment = F.get(F.split(href, "/", 5), 3)
    return F.when(
        F.contains(href, F.lit(host)) & ~segment.isin("", *NON_PROFILE_PATHS), segment
    )


def strict_instagram_handle(href: ColumnOrName, host: str) -> Column:
    """Like ``instagram_handle``, but strip the query and fragment and require a URL on ``host``."""
    base_url = F.regexp_extract(href, "^[^?#]*", 0)
    authority = F.get(F.split(base_url, "/", 4), 2)
    return F.when(authority.isin(host, f"www.{host}"), instagram_handle(base_url, host))


def youtube_search_handle(href: ColumnOrName, host: str) -> Column:
    """Extract the channel handle from an absolute URL in web search results."""
    handle = F.substring_index(F.substring_index(href, "@", -1), "/", 1)
    return F.when(
        F.startswith(href, F.lit(f"https://www.{host}/@")), text.trimmed(handle)
    )


def youtube_relative_handle(href: ColumnOrName) -> Column:
    """Extract the channel handle, possibly empty, from a relative YouTube URL such as '/@name'."""
    handle = F.substring_index(href, "/@", -1)
    return F.when(F.startswith(href, F.lit("/@")), text.trimmed(handle))


def tiktok_handle(href: ColumnOrName, host: str) -> Column:
    return _extract_first_group(
        href, rf"^https://www\.{re.escape(host)}/@([{text.WORD_CHARACTERS}.-]+)"
    )


def tiktok_video_id(href: ColumnOrName) -> Column:
    return _extract_first_group(href, "/video/([0-9]+)")


def x_handle(href: ColumnOrName, host: str) -> Column:
    """Extract the account handle from a URL that ends with it."""
    return _extract_first_group(href, rf"{re.escape(host)}/([A-Za-z0-9_.]+)\z")


def format_url(template: str, *values: ColumnOrName) -> Column:
    """Fill the ``{}`` placeholders with unescaped ``values``. Returns null if any value is null."""
    first, *rest = template.split("{}")
    parts = [F.lit(first)]
    for value, literal in zip(values, rest, strict=True):
        parts += [value, F.lit(literal)]
    return F.concat(*parts)


def _extract_first_group(href: ColumnOrName, pattern: str) -> Column:
    return F.get(F.regexp_extract_all(href, F.lit(pattern), 1), 0)
