"""Row-by-row Python reference implementations of the jobs that have no SQL definition.

Each job function takes a data directory.
"""

import json
import re
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import product

from creatorloom.functions.text import WHITE_SPACE
from creatorloom.plain_sql import SQL_FILES
from creatorloom.sources import inputs
from tests.support import dom
from tests.support.tables import pick, read_rows, sql_rows

PLATFORMS = ("instagram", "youtube", "tiktok", "x")
EMOJI = re.compile("[\U0001f000-\U0001faff\u2600-\u27bf\ufe0f\u200d]")


def expected_rows(job: str, data_dir: str) -> list[dict]:
    """Compute a job's expected rows from its SQL, falling back to its function in this module."""
    return sql_rows(job, data_dir) if job in SQL_FILES else globals()[job](data_dir)


def normalise(name: str | None, platform: str = "") -> str:
    handle = (name or "").strip(WHITE_SPACE).lower()
    return handle.lstrip("@") if platform == "x" else handle


def parse_count(text: str, ignored_chars: str, suffix_padding: str) -> int | None:
    """Parse the first number in ``text`` after removing ``ignored_chars``.

    Characters in ``suffix_padding`` may appear between the number and its k/m/b suffix.
    """
    cleaned = "".join(char for char in text.lower() if char not in ignored_chars)
    parts = re.split("([0-9.]+)", cleaned, maxsplit=1)
    if len(parts) == 1:
        return 0
    if parts[1].count(".") > 1 or parts[1] == ".":
        return None
    exponent = "kmb".find(parts[2].lstrip(suffix_padding)[:1] or "?") + 1
    value = float(parts[1]) * 1000**exponent
    return int(value) if value < 2**63 else None


def parse_label_count(label: str) -> int | None:
    return parse_count(label, ",+", WHITE_SPACE)


def parse_element_count(element: dom.Element | None) -> int | None:
    return parse_count(element.text(), ",", "") if element else 0


def extract_profile_handle(href: str | None) -> str | None:
    segment = [*(href or "").split("/"), "", "", ""][3]
    is_profile = (
        segment not in ("", "p", "explore", "reel", "tv")
        and "instagram.example" in href
    )
    return segment if is_profile else None


def grouped(rows, *keys: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return dict(groups)


def fetches(
    data_dir: str, table: inputs.InputTable, answered_only: bool = True
) -> list[dict]:
    """Return fetches deduplicated by ``seq``, in fetch order."""
    rows = {row["seq"]: row for row in read_rows(data_dir, table)}.values()
    filtered = (row for row in rows if row["http_status"] == 200 or not answered_only)
    return sorted(filtered, key=lambda row: (row["fetched_at"], row["seq"]))


@cache
def blocks(data_dir: str) -> list[dict]:
    rows = []
    for page in fetches(data_dir, inputs.SERP_PAGES):
        for pos, block in enumerate(
            dom.parse(page["html"]).find_all("div", "MjjYud"), 1
        ):
            href = next(iter(block.links()), None)
            label_element = block.find("div", "byrV5b")
            label = label_element.text(trim_pieces=True) if label_element else "0"
            parsed = {
                "handle": extract_profile_handle(href),
                "followers": parse_label_count(label),
            }
            rows.append(page | {"pos": pos, "href": href, "label": label} | parsed)
    return rows


def sightings(data_dir: str) -> list[dict]:
    return [
        row
        for row in blocks(data_dir)
        if row["handle"] and (row["followers"] or 0) >= 50_000
    ]


def serp_result_blocks(data_dir):
    return pick(
        blocks(data_dir),
        "seq",
        "pos",
        "keyword",
        "place",
        "fetched_at",
        "href",
        "label",
    )


def follower_label_counts(data_dir):
    return [
        {"label": label, "followers": parse_label_count(label), "blocks": len(rows)}
        for label, rows in grouped(blocks(data_dir), "label").items()
    ]


def profile_link_handles(data_dir):
    def extract_clean_handle(href):
        url = re.split("[?#]", href)[0]
        is_instagram = url.split("/")[2:3] in (
            ["instagram.example"],
            ["www.instagram.example"],
        )
        return extract_profile_handle(url) if is_instagram else None

    return [
        {
            "href": href,
            "handle": rows[0]["handle"],
            "clean_handle": extract_clean_handle(href),
            "blocks": len(rows),
        }
        for href, rows in grouped(blocks(data_dir), "href").items()
        if href is not None
    ]


def discover_creators(data_dir):
    return [
        {
            "handle": handle,
            "sightings": len(rows),
            "keywords": len({row["keyword"] for row in rows}),
            "max_followers": max(row["followers"] for row in rows),
            "first_seen_at": rows[0]["fetched_at"],
        }
        for handle, rows in grouped(sightings(data_dir), "handle").items()
    ]


def stream_discover_creators(data_dir):
    first_sightings = [
        rows[0] for rows in grouped(sightings(data_dir), "handle").values()
    ]
    creators = [row | {"first_seen_at": row["fetched_at"]} for row in first_sightings]
    return pick(creators, "handle", "first_seen_at", "keyword", "place", "followers")


def keyword_top_creators(data_dir):
    result = []
    for query_sightings in grouped(sightings(data_dir), "keyword", "place").values():
        creators = grouped(query_sightings, "handle").values()
        ranked = sorted(
            creators, key=lambda rows: (-rows[-1]["followers"], rows[-1]["handle"])
        )
        for rank, rows in enumerate(ranked[:10], 1):
            best_position = min(row["page_offset"] + row["pos"] for row in rows)
            result.append(
                rows[-1] | {"creator_rank": rank, "best_position": best_position}
            )
    return pick(
        result,
        "keyword",
        "place",
        "handle",
        "creator_rank",
        "followers",
        "best_position",
    )


@cache
def lookups(data_dir: str, kind: str) -> dict[str, dom.Element | None]:
    """Map each handle to its latest successful lookup page of ``kind``, or None if all failed."""
    latest = {}
    for page in fetches(data_dir, inputs.LOOKUP_PAGES, answered_only=False):
        handle = normalise(page["requested_handle"])
        if page["kind"] == kind:
            is_success = page["http_status"] == 200
            latest[handle] = (
                dom.parse(page["html"]) if is_success else latest.get(handle)
            )
    return latest


def _links(
    page: dom.Element | None, prefix: str, css_class: str | None = None
) -> list[str]:
    return (
        [href for href in page.links(css_class) if href.startswith(prefix)]
        if page
        else []
    )


def match_youtube_handles(data_dir):
    searches = lookups(data_dir, "yt_search")
    suggestions = lookups(data_dir, "yt_fallback")

    def find_match(handle):
        for href in _links(searches.get(handle), "https://www.youtube.example/@"):
            name = href.rpartition("@")[2].partition("/")[0].strip(WHITE_SPACE)
            if handle in name.lower():
                return name, "exact" if name.lower() == handle else "partial"
        page = suggestions.get(handle)
        first_link = [*_links(page, "/@", "channel-link"), *_links(page, "/@"), ""][0]
        name = first_link.rpartition("/@")[2].strip(WHITE_SPACE)
        return (name, "fallback") if name else (None, None)

    columns = ("handle", "youtube_username", "match_kind")
    return [
        dict(zip(columns, (handle, *find_match(handle))))
        for handle in {*searches, *suggestions}
    ]


def match_tiktok_handles(data_dir):
    prefix = "https://www.tiktok.example/@"
    result = []
    for handle, page in lookups(data_dir, "tt_search").items():
        names = (
            re.match(r"[\w.-]*", href[len(prefix) :])[0]
            for href in _links(page, prefix)
        )
        matched_name = next(
            (name for name in names if name and name.lower() == handle), None
        )
        result.append({"handle": handle, "tiktok_username": matched_name})
    return result


def match_x_handles(data_dir):
    result = []
    for handle, page in lookups(data_dir, "x_profile").items():
        texts = (
            span.sole_text() or "" for span in (page.find_all("span") if page else [])
        )
        shown = next(
            (text.strip(WHITE_SPACE).lstrip("@") for text in texts if text[:1] == "@"),
            None,
        )
        matched_name = shown if shown is not None and shown.lower() == handle else None
        result.append(
            {"handle": handle, "shown_handle": shown, "x_username": matched_name}
        )
    return result


def x_link_handles(data_dir):
    pages_by_name = defaultdict(list)
    for table in (inputs.SERP_PAGES, inputs.LOOKUP_PAGES):
        for page in fetches(data_dir, table):
            for href in dom.parse(page["html"]).links():
                base_url, _, name = href.rpartition("/")
                if base_url.endswith("x.example") and re.fullmatch(
                    r"[\w.]+", name, re.ASCII
                ):
                    pages_by_name[name].append((table.name, page["seq"]))
    return [
        {"x_username": name, "links": len(pages), "pages": len(set(pages))}
        for name, pages in pages_by_name.items()
    ]


def discover_and_match_handles(data_dir):
    """Return the handle map without the ``created_at`` column."""
    columns = ("youtube_username", "tiktok_username", "x_username", "match_kind")
    matches = defaultdict(lambda: dict.fromkeys(columns))
    for matcher in (match_youtube_handles, match_tiktok_handles, match_x_handles):
        for row in matcher(data_dir):
            matches[row["handle"]].update(
                {name: row[name] for name in columns if name in row}
            )
    handles = {row["handle"] for row in sightings(data_dir)}
    rows = (
        {"instagram_username": handle} | matches[normalise(handle)]
        for handle in handles
    )
    return [row for row in rows if all(len(name or "") <= 150 for name in row.values())]


def handle_map_changes(data_dir):
    def extract_links(rows):
        links = (
            (
                normalise(row["instagram_username"]),
                platform,
                normalise(row[f"{platform}_username"], platform),
            )
            for row in rows
            for platform in PLATFORMS
        )
        return {link for link in links if all(link)}

    old = extract_links(read_rows(data_dir, inputs.ROSTER))
    new = extract_links(discover_and_match_handles(data_dir))
    return [
        dict(
            zip(
                ("instagram_handle", "platform", "handle", "change_kind"), (*link, kind)
            )
        )
        for kind, links in {
            "added": new - old,
            "removed": old - new,
            "kept": old & new,
        }.items()
        for link in links
    ]


def keyword_match_coverage(data_dir):
    by_handle = grouped(sightings(data_dir), "handle")
    totals = defaultdict(Counter)
    for row in discover_and_match_handles(data_dir):
        keywords = {
            sighting["keyword"] for sighting in by_handle[row["instagram_username"]]
        }
        matched = [
            row[f"{platform}_username"] is not None for platform in PLATFORMS[1:]
        ]
        kinds = ("exact", "partial", "fallback")
        flags = (
            {"creators": True, "only_here": len(keywords) == 1}
            | {f"youtube_{kind}": row["match_kind"] == kind for kind in kinds}
            | {"on_tiktok": matched[1], "on_x": matched[2]}
            | {"on_all": all(matched), "on_none": not any(matched)}
        )
        for keyword in keywords:
            totals[keyword].update({name: int(flag) for name, flag in flags.items()})
    return [{"keyword": keyword, **counts} for keyword, counts in totals.items()]


def lookup_request_frontier(data_dir):
    prefixes = {
        "yt_search": "https://search.example/search?q=site:youtube.example/@",
        "tt_search": "https://search.example/search?q=site:tiktok.example/@",
        "x_profile": "https://x.example/",
        "yt_fallback": "https://www.youtube.example/results?search_query=",
    }
    matches = match_youtube_handles(data_dir)
    matched = {
        row["handle"] for row in matches if row["match_kind"] in ("exact", "partial")
    }
    unmatched = set(lookups(data_dir, "yt_search")) - matched
    return [
        {
            "handle": handle,
            "kind": kind,
            "url": prefix + handle,
            "pending": lookups(data_dir, kind).get(normalise(handle)) is None,
        }
        for handle in {row["handle"] for row in sightings(data_dir)}
        for kind, prefix in prefixes.items()
        if kind != "yt_fallback" or normalise(handle) in unmatched
    ]


@cache
def tiktok_profile_rows(data_dir):
    rows = []
    for fetch in fetches(data_dir, inputs.TIKTOK_PAGES):
        page = dom.parse(fetch["html"])
        username = normalise(fetch["requested_handle"])
        bio = page.find("h2", mark="user-bio")
        rows.append(
            {
                "seq": fetch["seq"],
                "username": username,
                "fetched_at": fetch["fetched_at"],
                "profile_url": f"https://www.tiktok.example/@{username}",
                "followers": parse_element_count(
                    page.find("strong", mark="followers-count")
                ),
                "total_likes": parse_element_count(
                    page.find("strong", mark="likes-count")
                ),
                "bio": EMOJI.sub("", bio.text().strip(WHITE_SPACE)) if bio else "",
            }
        )
    return rows


@cache
def tiktok_post_blocks(data_dir):
    return [
        {
            "seq": fetch["seq"],
            "pos": pos,
            "username": normalise(fetch["requested_handle"]),
            "fetched_at": fetch["fetched_at"],
            "video_id": next(iter(re.findall("/video/([0-9]+)", url)), None),
            "video_url": url,
            "video_views": parse_element_count(
                block.find("strong", mark="video-views")
            ),
        }
        for fetch in fetches(data_dir, inputs.TIKTOK_PAGES)
        for page in [dom.parse(fetch["html"])]
        for pos, block in enumerate(page.find_all("div", mark="user-post-item"), 1)
        for url in block.links()[:1]
        if pos <= 10 and f"/@{normalise(fetch['requested_handle'])}/video" in url
    ]


def _first_violated_rule(**violations: bool) -> str | None:
    return next((rule for rule, is_violated in violations.items() if is_violated), None)


def _tiktok_incoming(data_dir, roster=None) -> tuple[list[dict], list[dict]]:
    """Return incoming TikTok users and posts, each tagged with its first violated rule, if any."""
    roster = read_rows(data_dir, inputs.ROSTER) if roster is None else roster
    roster_handles = {normalise(row["tiktok_username"]) for row in roster} - {""}
    posts = [
        dict(row)
        for row in tiktok_post_blocks(data_dir)
        if row["username"] in roster_handles
    ]
    seqs_with_posts = {row["seq"] for row in posts}
    users = [
        dict(row)
        for row in tiktok_profile_rows(data_dir)
        if row["seq"] in seqs_with_posts
    ]
    for row in users:
        row["rule"] = _first_violated_rule(
            too_long=len(row["username"]) > 100,
            bad_count=None in (row["followers"], row["total_likes"]),
        )
    valid_usernames = {row["username"] for row in users if not row["rule"]}
    for row in posts:
        row["rule"] = _first_violated_rule(
            null_key=row["video_id"] is None,
            too_long=len(row["video_id"] or "") > 100,
            bad_count=row["video_views"] is None,
            out_of_range=(row["video_views"] or 0) >= 2**31,
            no_parent=row["username"] not in valid_usernames,
        )
    return users, posts


def tiktok_load_users(data_dir, roster=None):
    users, _ = _tiktok_incoming(data_dir, roster)
    latest_users = {row["username"]: row for row in users if not row["rule"]}
    return pick(
        latest_users.values(),
        "username",
        "profile_url",
        "followers",
        "total_likes",
        "bio",
    )


def tiktok_load_posts(data_dir, roster=None):
    _, posts = _tiktok_incoming(data_dir, roster)
    latest_posts = {row["video_id"]: row for row in posts if not row["rule"]}
    return pick(
        latest_posts.values(), "username", "video_id", "video_url", "video_views"
    )


def load_rejects(data_dir):
    """Return the quarantined rows without the ``row_json`` column."""
    tiktok_users, tiktok_posts = _tiktok_incoming(data_dir)
    x_rows = sql_rows("x_incoming_rows", data_dir)
    tweets = [
        row | {"rule": "null_key"} if row["tweet_id"] is None else row for row in x_rows
    ]
    incoming = [
        (
            "instagram_load_users",
            "user_id",
            sql_rows("instagram_incoming_users", data_dir),
        ),
        (
            "instagram_load_posts",
            "post_id",
            sql_rows("instagram_incoming_posts", data_dir),
        ),
        ("tiktok_load_users", "username", tiktok_users),
        ("tiktok_load_posts", "video_id", tiktok_posts),
        (
            "youtube_load_channels",
            "channel_id",
            sql_rows("youtube_incoming_channels", data_dir),
        ),
        (
            "youtube_load_videos",
            "video_id",
            sql_rows("youtube_incoming_videos", data_dir),
        ),
        ("x_load_accounts", "id", x_rows),
        ("x_load_tweets", "tweet_id", tweets),
    ]
    columns = ("target", "seq", "pos", "rule", "row_key")
    return [
        dict(
            zip(columns, (target, row["seq"], row.get("pos", 0), row["rule"], row[key]))
        )
        for target, key, rows in incoming
        for row in rows
        if row["rule"]
    ]


def refresh_all_platforms(data_dir):
    roster = discover_and_match_handles(data_dir)
    control_columns = {
        "instagram_load_users": "follower_count",
        "instagram_load_posts": "like_count",
        "youtube_load_channels": "subscriber_count",
        "youtube_load_videos": "video_views",
        "x_load_accounts": "followers",
        "x_load_tweets": "likes",
    }
    values = {
        "discover_and_match_handles": [
            len(row["instagram_username"]) for row in roster
        ],
        "tiktok_load_users": [
            row["followers"] for row in tiktok_load_users(data_dir, roster)
        ],
        "tiktok_load_posts": [
            row["video_views"] for row in tiktok_load_posts(data_dir, roster)
        ],
    }
    for target, column in control_columns.items():
        values[target] = [row[column] for row in sql_rows(target, data_dir, roster)]
    return [
        {
            "target": target,
            "row_count": len(column),
            "control_total": sum(filter(None, column)),
        }
        for target, column in values.items()
    ]


def unified_post_feed(data_dir):
    columns = "post_id account_id published_at text views likes comments".split()
    sources = {
        "instagram": (
            sql_rows("instagram_load_posts", data_dir),
            "post_id user_id posted_at post_caption - like_count comments_count",
        ),
        "youtube": (
            sql_rows("youtube_load_videos", data_dir),
            "video_id channel_id video_published_at video_title"
            " video_views video_likes video_comments",
        ),
        "tiktok": (
            tiktok_load_posts(data_dir),
            "video_id username - - video_views - -",
        ),
        "x": (
            sql_rows("x_load_tweets", data_dir),
            "tweet_id user_id published_at text - likes comments_count",
        ),
    }
    return [
        {"platform": platform}
        | dict(zip(columns, map(row.get, source_columns.split())))
        for platform, (rows, source_columns) in sources.items()
        for row in rows
    ]


def creator_cross_platform_reach(data_dir):
    def get_latest_counts(rows, key, metric):
        ordered = sorted(rows, key=lambda row: (row["fetched_at"], row["seq"]))
        return {
            row[key]: row[metric]
            for row in ordered
            if row[key] and (row[metric] or 0) > 0
        }

    audiences = [
        get_latest_counts(
            sql_rows("instagram_profile_rows", data_dir), "handle", "follower_count"
        ),
        get_latest_counts(
            sql_rows("youtube_channel_rows", data_dir), "username", "subscriber_count"
        ),
        get_latest_counts(tiktok_profile_rows(data_dir), "username", "followers"),
        get_latest_counts(sql_rows("x_tweet_rows", data_dir), "handle", "followers"),
    ]
    columns = (
        "instagram_followers",
        "youtube_subscribers",
        "tiktok_followers",
        "x_followers",
    )
    result = {}
    for row in sorted(read_rows(data_dir, inputs.ROSTER), key=lambda row: row["id"]):
        handles = [
            normalise(row[f"{platform}_username"], platform) for platform in PLATFORMS
        ]
        sizes = [audience.get(handle) for audience, handle in zip(audiences, handles)]
        known_sizes = [size for size in sizes if size]
        totals = {"platforms": len(known_sizes), "total_reach": sum(known_sizes)}
        result[handles[0]] = (
            {"instagram_handle": handles[0]} | dict(zip(columns, sizes)) | totals
        )
    return [row for handle, row in result.items() if handle]


def mention_pagerank(data_dir):
    edges = sql_rows("mention_edges", data_dir)
    outgoing = grouped(edges, "source")
    incoming = grouped(edges, "target")
    accounts = {*outgoing, *incoming}
    totals = {
        source: sum(edge["posts"] for edge in group)
        for source, group in outgoing.items()
    }
    scores = {account: 1 / len(accounts) for account in accounts}
    for _ in range(20):
        contribs = Counter()
        for edge in edges:
            weight = edge["posts"] / totals[edge["source"]]
            contribs[edge["target"]] += scores[edge["source"]] * weight
        teleport = 0.15 + 0.85 * sum(
            scores[account] for account in accounts - set(outgoing)
        )
        scores = {
            account: teleport / len(accounts) + 0.85 * contribs[account]
            for account in accounts
        }
    return [
        {
            "account": account,
            "score": score,
            "mentioned_by": len(incoming.get(account, [])),
        }
        for account, score in scores.items()
    ]


def mention_hops(data_dir):
    profiles = sql_rows("instagram_profile_rows", data_dir)
    profiles.sort(key=lambda row: (row["fetched_at"], row["seq"]))
    named_profiles = (row for row in profiles if row["username"] is not None)
    followers = {
        row["username"].lower(): row["follower_count"] for row in named_profiles
    }
    outgoing = grouped(sql_rows("mention_edges", data_dir), "source")
    nearest = {}
    frontier = [
        (0, account, account)
        for account, size in followers.items()
        if size >= 1_000_000
    ]
    while frontier:
        current_level, frontier = sorted(frontier), []
        for hops, origin, account in current_level:
            if account not in nearest:
                nearest[account] = {"hops": hops, "nearest_origin": origin}
                frontier += [
                    (hops + 1, origin, edge["target"])
                    for edge in outgoing.get(account, [])
                ]
    unreachable = {"hops": None, "nearest_origin": None}
    return [
        {"account": account} | nearest.get(account, unreachable)
        for account in followers
    ]


def page_element_coverage(data_dir):
    def has_element(*selector):
        return lambda page: page.find(*selector)

    def has_link(pattern):
        return lambda page: any(re.match(pattern, href) for href in page.links())

    def has_handle_span(page):
        return any(
            (span.sole_text() or "").startswith("@") for span in page.find_all("span")
        )

    has_youtube_link = has_link(
        r"(?=https://www\.youtube\.example/@).*@(?!.*@)\s*[^/\s]"
    )
    has_tiktok_link = has_link(r"https://www\.tiktok\.example/@[\w.-]")
    elements = [
        (inputs.SERP_PAGES, None, "result", has_element("div", "MjjYud")),
        (inputs.SERP_PAGES, None, "follower_label", has_element("div", "byrV5b")),
        (inputs.LOOKUP_PAGES, "yt_search", "youtube_link", has_youtube_link),
        (
            inputs.LOOKUP_PAGES,
            "yt_fallback",
            "channel_link",
            has_element("a", "channel-link"),
        ),
        (
            inputs.LOOKUP_PAGES,
            "yt_fallback",
            "channel_path",
            has_link(r"(?=/@).*/@(?!.*/@)\s*\S"),
        ),
        (inputs.LOOKUP_PAGES, "tt_search", "tiktok_link", has_tiktok_link),
        (inputs.LOOKUP_PAGES, "x_profile", "handle_span", has_handle_span),
        (
            inputs.TIKTOK_PAGES,
            None,
            "followers",
            has_element("strong", None, "followers-count"),
        ),
        (
            inputs.TIKTOK_PAGES,
            None,
            "likes",
            has_element("strong", None, "likes-count"),
        ),
        (inputs.TIKTOK_PAGES, None, "bio", has_element("h2", None, "user-bio")),
        (inputs.TIKTOK_PAGES, None, "post", has_element("div", None, "user-post-item")),
        (
            inputs.TIKTOK_PAGES,
            None,
            "views",
            has_element("strong", None, "video-views"),
        ),
    ]
    result = []
    for table, kind, name, predicate in elements:
        by_day = defaultdict(list)
        for page in fetches(data_dir, table):
            if page.get("kind") == kind:
                by_day[page["fetched_at"].date()].append(
                    bool(predicate(dom.parse(page["html"])))
                )
        for day, flags in by_day.items():
            counts = {"pages": len(flags), "pages_with_element": sum(flags)}
            share = {"share": sum(flags) / len(flags)}
            result.append(
                {"source": table.name, "fetch_day": day, "element": name}
                | counts
                | share
            )
    return result


def follower_floor_errors(data_dir):
    profiles = sql_rows("instagram_profile_rows", data_dir)
    profiles.sort(key=lambda row: (row["fetched_at"], row["seq"]))
    actual = {
        row["handle"]: row["follower_count"]
        for row in profiles
        if row["follower_count"] > 0
    }
    label_counts = defaultdict(list)
    for row in blocks(data_dir):
        if row["handle"]:
            label_counts[normalise(row["handle"])].append(row["followers"] or 0)
    return [
        {
            "handle": handle,
            "label_followers": max(counts),
            "api_followers": actual[handle],
            "error": "missed" if actual[handle] >= 50_000 else "admitted",
        }
        for handle, counts in label_counts.items()
        if handle in actual and (max(counts) >= 50_000) != (actual[handle] >= 50_000)
    ]


def archive_landed_fetches(data_dir):
    result = []
    for table in inputs.LANDED_TABLES:
        dated = (
            row | {"day": row["fetched_at"].date()}
            for row in fetches(data_dir, table, False)
        )
        for day, rows in grouped(dated, "day").items():
            payloads = [row.get("html", row.get("body")) for row in rows]
            encoded = [payload.encode() for payload in payloads if payload is not None]
            result.append(
                {
                    "source": table.name,
                    "fetch_day": day,
                    "fetches": len(rows),
                    "answered": sum(row["http_status"] == 200 for row in rows),
                    "min_seq": min(row["seq"] for row in rows),
                    "max_seq": max(row["seq"] for row in rows),
                    "null_payloads": payloads.count(None),
                    "payload_bytes": sum(map(len, encoded)),
                    "payload_checksum": sum(map(zlib.crc32, encoded)),
                }
            )
    return result


def keyword_list_discovery(data_dir, keywords=None, places=None):
    pages = read_rows(data_dir, inputs.SERP_PAGES)
    key = ("keyword", "place", "page_offset")
    default_keywords = "comedian influencer actor blogger artist creator".split()
    keywords = keywords or default_keywords + sorted(page["keyword"] for page in pages)
    places = places or ["Nigeria", *sorted(page["place"] for page in pages)]
    successful_fetches = grouped(fetches(data_dir, inputs.SERP_PAGES), *key)
    sightings_by_request = grouped(sightings(data_dir), *key)
    seen_handles = set()
    result = []
    for request in product(
        dict.fromkeys(keywords), dict.fromkeys(places), (0, 10, 20, 30)
    ):
        handles = {row["handle"] for row in sightings_by_request.get(request, [])}
        url = "https://search.example/search?q=site:instagram.example+{}+{}&start={}"
        stats = {
            "request_no": len(result) + 1,
            "url": url.format(*request),
            "pending": request not in successful_fetches,
            "creators": len(handles),
            "new_creators": len(handles - seen_handles),
        }
        result.append(dict(zip(key, request)) | stats)
        seen_handles |= handles
    return result


def creator_dashboard_tables(data_dir):
    def sum_metric(posts, metric):
        values = [post[metric] for post in posts if post[metric] is not None]
        return sum(values) if values and abs(sum(values)) < 2**63 else None

    def rank_key(post):
        metrics = (post[name] for name in ("views", "likes"))
        return *((value is None, -(value or 0)) for value in metrics), post["post_id"]

    account_tables = {
        "instagram": (sql_rows("instagram_load_users", data_dir), "user_id"),
        "youtube": (sql_rows("youtube_load_channels", data_dir), "channel_id"),
        "tiktok": (tiktok_load_users(data_dir), "username"),
        "x": (sql_rows("x_load_accounts", data_dir), "id"),
    }
    handles = {
        (platform, row[key]): normalise(row["username"], platform)
        for platform, (rows, key) in account_tables.items()
        for row in rows
    }
    posts = defaultdict(list)
    for post in unified_post_feed(data_dir):
        month = f"{post['published_at']:%Y-%m}" if post["published_at"] else "undated"
        if handle := handles.get((post["platform"], post["account_id"])):
            posts[post["platform"], handle].append(post | {"month": month})
    roster = sorted(read_rows(data_dir, inputs.ROSTER), key=lambda row: row["id"])
    creators = {normalise(row["instagram_username"]): row for row in roster}
    return [
        {
            "instagram_handle": creator,
            "platform": platform,
            "post_month": month,
            "posts": len(rows),
        }
        | {
            metric: sum_metric(rows, metric)
            for metric in ("views", "likes", "comments")
        }
        | {"top_post_id": min(rows, key=rank_key)["post_id"]}
        for (creator, row), platform in product(creators.items(), PLATFORMS)
        for handle in [normalise(row[f"{platform}_username"], platform)]
        for month, rows in grouped(posts[platform, handle], "month").items()
        if creator
    ]


def _raw_bio(platform: str, fetch: dict) -> str | None:
    if platform == "tiktok":
        element = dom.parse(fetch["html"]).find("h2", mark="user-bio")
        return element.text() if element else None
    paths = {
        "instagram": ("business_discovery", "biography"),
        "youtube": ("items", 0, "snippet", "description"),
        "x": ("description",),
    }
    try:
        value = json.loads(fetch["body"])
        for key in paths[platform]:
            value = value[key]
    except (ValueError, TypeError, LookupError):
        return None
    return value


def extract_bio_contacts(bio: str) -> dict[str, str]:
    contacts = {}
    for token in re.findall(r"[-\w.~:/?#@&=%+]+", bio):
        candidate = token.rstrip(".:?")
        user, _, domain = candidate.partition("@")
        labels = [re.fullmatch(r"[-\w]+", label) for label in domain.split(".")]
        if candidate[:-1].lower().startswith(("http://", "https://", "www.")):
            contacts[candidate] = "link"
        elif re.fullmatch(r"[-\w.%+]+", user) and len(labels) > 1 and all(labels):
            contacts[candidate.lower()] = "email"
    return contacts


def creator_contact_directory(data_dir):
    latest_bios = {
        (platform, normalise(fetch["requested_handle"])): (bio, fetch["fetched_at"])
        for platform, table in inputs.PROFILE_SOURCES.items()
        for fetch in fetches(data_dir, table)
        if (bio := _raw_bio(platform, fetch)) is not None
    }
    return [
        account | {"contact": contact, "kind": kind, "seen_at": seen_at}
        for account in pick(sql_rows("roster_handles", data_dir), "platform", "handle")
        for bio, seen_at in [latest_bios.get(tuple(account.values()), ("", None))]
        for contact, kind in extract_bio_contacts(bio).items()
    ]


def reconcile_roster_loads(data_dir):
    incoming = {
        "instagram": (sql_rows("instagram_incoming_users", data_dir), "user_id"),
        "youtube": (sql_rows("youtube_incoming_channels", data_dir), "channel_id"),
        "tiktok": (_tiktok_incoming(data_dir)[0], "username"),
        "x": (sql_rows("x_incoming_rows", data_dir), "id"),
    }
    posts = Counter(
        (post["platform"], post["account_id"]) for post in unified_post_feed(data_dir)
    )
    stats = defaultdict(Counter)
    for platform, (rows, key) in incoming.items():
        by_fetch, stats_by_account = grouped(rows, "seq"), {}
        for fetch in fetches(
            data_dir, inputs.PROFILE_SOURCES[platform], answered_only=False
        ):
            handle_stats = stats[platform, normalise(fetch["requested_handle"])]
            accepted = {
                row[key] for row in by_fetch.get(fetch["seq"], []) if not row["rule"]
            }
            handle_stats.update(fetches=1, answered=int(fetch["http_status"] == 200))
            handle_stats.update(
                incoming=int(fetch["seq"] in by_fetch), accepted=len(accepted)
            )
            stats_by_account |= dict.fromkeys(accepted, handle_stats)
        for account, handle_stats in stats_by_account.items():
            handle_stats.update(accounts=1, posts=posts[platform, account])
    stages = "fetches answered incoming accepted accounts posts".split()
    outcomes = (
        "never_fetched never_answered skipped quarantined superseded loaded".split()
    )
    return [
        account
        | dict(zip(stages, counts))
        | {"outcome": outcomes[[*counts[:5], 0].index(0)]}
        for account in pick(sql_rows("roster_handles", data_dir), "platform", "handle")
        for counts in [[stats[tuple(account.values())][stage] for stage in stages]]
    ]
