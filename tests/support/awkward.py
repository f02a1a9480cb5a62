"""Generate a small random dataset with many edge cases. All names and texts are synthetic.

Values are sampled from short lists to produce duplicate keys, tied timestamps and exact boundary
values. The data is skewed, with one account holding a third of the rows. Payloads are deliberately
corrupted by truncating them, padding them or dropping keys.
"""

import json
import random
from datetime import datetime, timedelta

from creatorloom.sources import inputs

START = datetime(2025, 3, 3)
HOT_HANDLE = "hot.daily"
HANDLES = [
    "anavel",
    "anavel_tv",
    "anvael",
    "anavl",
    "bo.kiru",
    "cé_lumo",
    "dor-ek",
    "жарко",
    "ivo",
    "mu%_ta",
    "pelin2",
    "pelin3",
    "l" * 100,
    "m" * 101,
    "n" * 151,
]
WORDS = [
    "sola",
    "Vemil",
    "ブホヘ",
    "a/b",
    "x|y",
    "&",
    '"q"',
    "\xa0\u2003",
    "\n",
    "www",
    "http",
    "@",
    "https://l.example/@x#y",
    "awww!",
    "ht@x1tp://z",
    "@é/ñ",
    "@...",
    "👍🏾",
    "👨\u200d👩\u200d👧",
    "☀\ufe0f",
    "©",
    "#Tag",
    "#tag#TAG",
    "a#b#c",
    "#é",
    "#e",
    "#日本",
    "#_1",
    "##",
    "#½",
    "#🔥",
]
LABELS = [
    "2.5M+ followers",
    "50K followers",
    "49,999",
    "50,000",
    "8.2m",
    "10 members",
    "7\xa0K",
    "5.",
    ".5m",
    "1.2.3k",
    "Followers. 3k",
    "none",
    "",
    "9300000000b",
    "1e6",
    "3b",
    "2147483647",
    "2147483648",
    " <b>61</b> <i>k</i> ",
    "7&#48;k&nbsp;",
    "9<!-- x -->0k",
    "<div>80K</div>!",
]
COUNTS = [
    0,
    1,
    7,
    90,
    100,
    110,
    49_999,
    50_000,
    55_000,
    499_999,
    500_000,
    10**6,
    2**31 - 1,
    2**31,
]
QUOTED_COUNTS = [*map(str, COUNTS * 3), "", "n/a", "12.5", "-3", "007", str(2**63)]


def _bios_with_contacts() -> list[dict]:
    """Return the latest responses for some X accounts, with contact details and no tweets."""
    return [
        {
            "seq": 1_000 + i,
            "requested_handle": handle,
            "fetched_at": START + timedelta(days=15),
            "http_status": 200,
            "body": json.dumps(
                {"description": f"{handle}@Mail.example. WWW.l.example/{handle}?"}
            ),
        }
        for i, handle in enumerate(HANDLES[4:10])
    ]


class EdgeCaseData(random.Random):
    def tables(self) -> dict[inputs.InputTable, list[dict]]:
        return {
            inputs.SERP_PAGES: self._landed(60, self._search_page),
            inputs.LOOKUP_PAGES: self._landed(160, self._lookup_page),
            inputs.TIKTOK_PAGES: self._landed(70, self._tiktok_page),
            inputs.INSTAGRAM_RESPONSES: self._landed(220, self._instagram_response),
            inputs.INSTAGRAM_ACCOUNT_RESPONSES: self._landed(
                40, self._account_response
            ),
            inputs.YOUTUBE_CHANNEL_RESPONSES: self._landed(120, self._channel_response),
            inputs.YOUTUBE_PLAYLIST_RESPONSES: self._landed(
                70, self._playlist_response
            ),
            inputs.YOUTUBE_STATS_RESPONSES: self._landed(120, self._stats_response),
            inputs.X_RESPONSES: self._landed(70, self._x_response)
            + _bios_with_contacts(),
            inputs.ROSTER: [
                self._roster_row(row_id) for row_id in self.sample(range(-5, 99), 22)
            ],
            inputs.STORED_USERS: [
                self._stored_user(user_id) for user_id in range(4, 24)
            ],
            inputs.STORED_POSTS: [
                self._stored_post(post_id) for post_id in range(60, 460)
            ],
        }

    def _landed(self, count: int, make_payload) -> list[dict]:
        rows = []
        for seq in self.sample(range(1, 10 * count), count):
            handle = self._handle()
            minutes = self.choice([0, 0, 10, 11, 29, 30, 59, 60, 85, 115, 1439])
            fetched_at = START + timedelta(
                days=self.choice([0, 1, 6, 7, 8, 14]), minutes=minutes
            )
            row = {
                "seq": seq,
                "requested_handle": self.choice(
                    [handle, handle, handle.upper(), f"\xa0{handle}\n"]
                ),
                "fetched_at": fetched_at,
                "http_status": self._mostly(200, None, 400, 429, rate=0.15),
            }
            rows += [row | make_payload(handle, fetched_at)] * self._mostly(1, 2, 3)
        self.shuffle(rows)
        return rows

    def _mostly(self, default, *alternatives, rate: float = 0.1):
        return self.choice(alternatives) if self.random() < rate else default

    def _handle(self) -> str:
        return HOT_HANDLE if self.random() < 1 / 3 else self.choice(HANDLES)

    def _account_id(self, handle: str) -> str:
        return str(self._mostly([HOT_HANDLE, *HANDLES].index(handle), 3, 30, 31))

    def _text(self) -> str:
        mentions = [
            f"@{self._handle().title()}{self.choice(['', '.', '!'])}" for _ in range(9)
        ]
        return self.choice([" ", " ", ""]).join(
            self.choices(WORDS + mentions, k=self.randrange(7))
        )

    def _some(self, make_item, max_count: int) -> list:
        return [make_item() for _ in range(self.randrange(max_count + 1))]

    def _time(self, now: datetime) -> str:
        max_age = timedelta(days=180)
        ages = [
            timedelta(),
            timedelta(days=1),
            timedelta(days=7),
            max_age,
            max_age + timedelta(seconds=1),
        ]
        timestamp = now - self.choice(ages)
        return self._mostly(
            f"{timestamp:%FT%T}Z",
            *(
                f"{timestamp:%F %T}+00:00",
                f"{timestamp:%FT%T}.250-0130",
                f"{timestamp:%FT%T}",
            ),
            *(
                f"{timestamp:%F}",
                f"{timestamp:%FT%T}Z\n",
                "2025-02-30T10:00:00Z",
                "",
                "never",
            ),
            rate=0.3,
        )

    def _with_gaps(self, value):
        if isinstance(value, list):
            return [
                self._mostly(self._with_gaps(item), None, rate=0.02) for item in value
            ]
        if isinstance(value, dict):
            retained_items = (
                (key, self._with_gaps(item))
                for key, item in value.items()
                if self.random() > 0.03
            )
            return {
                key: self._mostly(item, None, rate=0.03) for key, item in retained_items
            }
        return value

    def _body(self, payload: dict) -> dict:
        payload = self._with_gaps(
            payload | self._mostly({}, {"new": [[1], [], {"flag": True}]})
        )
        body = json.dumps(
            payload, ensure_ascii=self.random() < 0.5, indent=self._mostly(None, 1)
        )
        malformed_bodies = [
            None,
            "",
            body[:-1],
            body[: len(body) // 2],
            body * 2,
            f"[{body}]",
            "<h1>Down</h1>",
        ]
        return {"body": self._mostly(body, f" {body}\n", *malformed_bodies)}

    def _page(self, fragments: list[str]) -> dict:
        hidden_templates = ["<!-- {} -->", "<script>s = '{}';</script>"]
        html = "".join(
            self._mostly("{}", *hidden_templates).replace("{}", f) for f in fragments
        )
        return {
            "html": self._mostly(
                html, None, "", html[: html.rfind(">", 0, len(html) // 2) + 1]
            )
        }

    def _anchor(self, href: str, attributes: str = "") -> str:
        templates = [
            '<a {1} href="{0}">',
            "<A HREF='{0}' {1}>",
            '<a data-href="/x" {1} href = "{0}">',
        ]
        start_tag = self._mostly(self.choice(templates), "<a name=r>", "<a href>")
        return start_tag.format(href, attributes) + "</a>"

    def _search_page(self, _handle: str, _now: datetime) -> dict:
        def make_search_result() -> str:
            href = self._mostly(
                "https://www.instagram.example/{}/",
                "https://instagram.example/{}?hl=en&amp;copy=1",
                "https://instagram.example/p/{}",
                "/url?q=https://www.instagram.example/{}/",
                "https://instagram.example/ {}#top",
                "https://x.example/{}",
                "https://max.example/{}",
                "https://instagram.example/",
                rate=0.35,
            ).format(self._mostly(self._handle(), self._handle().title()))
            label = self._mostly(
                f'<div class="byrV5b sm">{self.choice(LABELS)}</div>', ""
            )
            classes = self._mostly(
                '"MjjYud"', "MjjYud", "'g MjjYud'", '"MjjYud-ad"', '"mjjyud"', rate=0.3
            )
            end_tag = self._mostly("</div>", "", rate=0.03)
            return (
                f"<div class={classes}><div>{self._anchor(href)}</div>{label}{end_tag}"
            )

        return self._page(self._some(make_search_result, 14)) | {
            "keyword": self.choice(
                ["potter", "potter", "all", "Potter", "wood carver"]
            ),
            "place": self._mostly("Zebil", "Lofem", "100% {}", rate=0.3),
            "page_offset": self.choice([0, 10, 30, 40]),
        }

    def _lookup_page(self, handle: str, _now: datetime) -> dict:
        def make_fragment() -> str:
            name = self.choice(
                [
                    handle,
                    handle.upper(),
                    f"the{handle}",
                    self._handle(),
                    f"{handle} ",
                    "",
                ]
            )
            suffix = self._mostly("", "/videos", "?lang=en", "/@other", rate=0.3)
            span = self.choice(
                ["@{}", "<b>&#64;@{}</b>", " @{}", "@{}<i>x</i>", "<br>@{}", "{}"]
            )
            return self.choice(
                [
                    self._anchor(f"https://www.youtube.example/@{name}{suffix}"),
                    self._anchor(f"https://www.tiktok.example/@{name}{suffix}"),
                    self._anchor(
                        f"/@{name}{suffix}", self.choice(["", 'class="a channel-link"'])
                    ),
                    self._anchor(f"https://x.example/{name}{suffix}"),
                    f"<span>{span.format(name)}</span>",
                ]
            )

        kind = self.choice(
            ["yt_search", "yt_fallback", "tt_search", "x_profile", "other"]
        )
        return self._page(self._some(make_fragment, 14)) | {"kind": kind}

    def _tiktok_page(self, handle: str, _now: datetime) -> dict:
        def make_counter(metric: str) -> str:
            return self._mostly(
                f'<strong data-e2e="{metric}">{self.choice(LABELS)}</strong>', ""
            )

        def make_post() -> str:
            owner = self._mostly(handle, handle.upper(), self._handle())
            path = self._mostly(
                f"video/{self.randrange(60)}",
                "photo/1",
                "video/x",
                "video/" + "7" * 101,
            )
            link = self._anchor(f"https://www.tiktok.example/@{owner}/{path}")
            return f'<div data-e2e="user-post-item"><div>{link}</div>{make_counter("video-views")}</div>'

        bio = self._mostly(
            f"<h2 data-e2e=user-bio> {self._text()}<b>&lt;3</b> </h2>", ""
        )
        return self._page(
            [
                make_counter("followers-count"),
                make_counter("likes-count"),
                bio,
                *self._some(make_post, 13),
            ]
        )

    def _instagram_response(self, handle: str, now: datetime) -> dict:
        def make_post() -> dict:
            return {
                "id": str(self.randrange(120)),
                "caption": self._text(),
                "like_count": self.choice(COUNTS),
                "comments_count": self.randrange(3),
                "timestamp": self._time(now),
                "media_url": "https://cdn.example/m" + "/" * self.randrange(3),
                "permalink": "https://www.instagram.example/p/1/",
            }

        account = {
            "id": self._account_id(handle),
            "username": self._mostly(
                handle, handle.title(), self._handle(), "renamed", rate=0.4
            ),
            "name": self._mostly(
                "Name", "", "😀" + "n" * 100, "𝒩" * 100, "n" * 101, rate=0.2
            ),
            "biography": self._mostly("Bio", self._text(), rate=0.4),
            "profile_picture_url": "https://cdn.example/u//",
            "followers_count": self.choice(COUNTS),
            "media_count": self.choice(COUNTS),
            "media": {"data": self._some(make_post, self.choice([2, 14]))},
        }
        errors = [
            {"code": 4},
            {"code": 613},
            {"message": "TOO Many calls"},
            {"code": 100},
            {},
        ]
        error_fields = self._mostly(
            {}, *({"error": error} for error in errors), rate=0.15
        )
        return self._body({"business_discovery": account} | error_fields)

    def _account_response(self, _handle: str, _now: datetime) -> dict:
        payload = {"instagram_business_account": {"id": self._mostly("178", "")}}
        page = {"page_id": str(self.randrange(16))}
        return (
            self._body(self._mostly(payload, {}, payload | {"error": {}}, rate=0.3))
            | page
        )

    def _channel_response(self, handle: str, now: datetime) -> dict:
        def make_channel() -> dict:
            count_fields = ("subscriberCount", "videoCount", "viewCount")
            return {
                "id": self._mostly("UC" + self._account_id(handle), "U" * 101),
                "snippet": {
                    "title": self._text(),
                    "description": self._text(),
                    "publishedAt": self._time(now),
                    "thumbnails": {"high": {"url": "https://cdn.example/c"}},
                },
                "statistics": {
                    name: self.choice(QUOTED_COUNTS) for name in count_fields
                },
                "contentDetails": {
                    "relatedPlaylists": {"uploads": "UU" + self._account_id(handle)}
                },
            }

        return self._body(
            {"items": [make_channel() for _ in range(self._mostly(1, 0, 2))]}
        )

    def _video_id(self) -> str:
        return self._mostly(
            f"v{self.randrange(25)}", "viral", "viral", "v" * 101, rate=0.4
        )

    def _playlist_response(self, handle: str, now: datetime) -> dict:
        def make_playlist_item() -> dict:
            description = self._mostly(self._text(), "é😀  #" * 17_000, rate=0.01)
            return {
                "snippet": {"title": self._text(), "description": description},
                "contentDetails": {
                    "videoId": self._video_id(),
                    "videoPublishedAt": self._time(now),
                },
            }

        playlist = {"uploads_playlist_id": "UU" + self._account_id(handle)}
        return self._body({"items": self._some(make_playlist_item, 13)}) | playlist

    def _stats_response(self, _handle: str, _now: datetime) -> dict:
        def make_video_stats() -> dict:
            count_fields = ("viewCount", "likeCount", "commentCount")
            statistics = {name: self.choice(QUOTED_COUNTS) for name in count_fields}
            return {"id": self._video_id(), "statistics": self._mostly(statistics, {})}

        return self._body({"items": self._some(make_video_stats, 12)})

    def _x_response(self, handle: str, now: datetime) -> dict:
        def make_tweet() -> dict:
            count_fields = ("retweet_count", "reply_count", "like_count")
            return {
                "id": str(self.randrange(60)),
                "text": self._text(),
                "created_at": self._time(now),
                "public_metrics": {name: self.choice(COUNTS) for name in count_fields},
            }

        account = {
            "id": self._mostly(self._account_id(handle), "1" * 50, "1" * 51),
            "username": handle + "✨",
            "description": self._text(),
            "created_at": self._time(now),
            "verified": self.random() < 0.5,
            "location": " Zebil/Lofem ",
            "public_metrics": {"followers_count": self.choice(COUNTS)},
        }
        return self._body(account | {"tweets": self._some(make_tweet, 7)})

    def _roster_row(self, row_id: int) -> dict:
        def make_username() -> str | None:
            name = self.choice([HOT_HANDLE, *HANDLES])
            edge_cases = [
                None,
                None,
                "",
                " ",
                "@",
                f"@@{name}",
                f"\u3000{name.upper()} ",
                f'"{name}",\nx',
            ]
            return self._mostly(name, *edge_cases, rate=0.45)

        usernames = {
            f"{platform}_username": make_username()
            for platform in ("instagram", "youtube", "tiktok", "x")
        }
        return usernames | {
            "id": row_id,
            "youtube_confirmed": self.choice([True, False, None]),
        }

    def _stored_user(self, user_id: int) -> dict:
        return {
            "user_id": str(user_id),
            "username": self._mostly(self._handle(), " Anavel", rate=0.2),
            "name": self.choice([None, "", "Name", "Name", "𝒩" * 100, "n" * 101]),
            "follower_count": self.choice([None, *COUNTS]),
            "bio": self._mostly(self._text(), None),
            "media_count": self.choice([None, 5]),
        }

    def _stored_post(self, post_id: int) -> dict:
        age = timedelta(days=self.randrange(0, 130, 3), hours=self.choice([0, 1, 23]))
        return {
            "post_id": str(post_id),
            "post_caption": self._mostly(self._text(), None),
            "like_count": self.choice([None, 0, 0, 1, 2, 2, 3, 10, 15, 900]),
            "comments_count": self.choice([None, 0, 1]),
            "posted_at": self._mostly(START - age, None),
            "post_media_url": "https://cdn.example/m",
            "post_permalink": "https://www.instagram.example/p/1/",
            "user_id": (
                "5" if self.random() < 1 / 3 else str(int(self.triangular(0, 28, 8)))
            ),
        }
