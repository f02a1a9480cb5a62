"""Default business rule settings. Every job accepts them as arguments."""

from dataclasses import dataclass

# Minimum follower count for an account to qualify as a creator.
MIN_FOLLOWERS = 50_000

# Maximum age of a post, at fetch time, for it to count as recent.
RECENT_DAYS = 180

# Maximum number of entries processed per response.
POSTS_PER_RESPONSE = 10
TWEETS_PER_RESPONSE = 5

# Pagination offsets of the search pages requested for each keyword and place.
SEARCH_OFFSETS = (0, 10, 20, 30)

# Default search keywords and places for a new installation.
SEARCH_KEYWORDS = ("comedian", "influencer", "actor", "blogger", "artist", "creator")
SEARCH_PLACES = ("Nigeria",)

# Maximum input bytes per streaming micro-batch, regardless of the backlog size.
STREAM_BATCH_BYTES = 16 * 2**30


@dataclass(frozen=True)
class Hosts:
    """Host names, without ``www.``, used to recognise links and to build URLs."""

    instagram: str = "instagram.example"
    youtube: str = "youtube.example"
    tiktok: str = "tiktok.example"
    x: str = "x.example"
    search: str = "search.example"


HOSTS = Hosts()
