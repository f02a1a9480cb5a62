"""Edge-case tests for column functions. All inputs, including malformed ones, are synthetic."""

import json
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from creatorloom.functions import counts, links, payloads, text, times
from creatorloom.operators import json_paths
from tests.support import brute_force
from tests.support.tables import evaluate


def assert_cases(spark, function, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, function, cases))) == cases


def test_label_count(spark):
    cases = {
        "2.5M+ followers": 2_500_000,
        "50K followers": 50_000,
        "1,234 followers": 1_234,
        "8.2m": 8_199_999,
        "4.35M": 4_350_000,
        "10 members": 10_000_000,
        "10\xa0m": 10_000_000,
        "5.": 5,
        ".5k": 500,
        "1e6": 1,
        "9223372036854775807": None,
        "9" * 400: None,
        "Followers. 3k": None,
        "1.2.3k": None,
        "٣k": 0,
        "": 0,
        None: 0,
    }
    assert_cases(spark, counts.label_count, cases)


def test_label_count_can_require_whole_word_suffix(spark):
    cases = {"10 members": 10, "10 m followers": 10_000_000, "3K": 3_000}
    assert_cases(
        spark, lambda label: counts.label_count(label, whole_word_suffix=True), cases
    )


def test_counter_count_requires_suffix_directly_after_number(spark):
    cases = {
        "8.2M": 8_199_999,
        "10 m": 10,
        "1,5k": 15_000,
        "2+k": 2,
        "..": None,
        None: 0,
    }
    assert_cases(spark, counts.counter_count, cases)


def test_label_count_matches_python_reference_on_random_text(spark):
    rng = random.Random(1)
    labels = (
        "".join(rng.choices("0123456789..,+ kKmMb\xa0x", k=7)) for _ in range(3_000)
    )
    assert_cases(
        spark,
        counts.label_count,
        {label: brute_force.parse_label_count(label) for label in labels},
    )


def test_quoted_count(spark):
    cases = {"12": 12, "-3": -3, str(2**63 - 1): 2**63 - 1, None: 0}
    invalid_cases = dict.fromkeys(["", "1.5", "n/a", "1e3", "12\n", str(2**63)])
    assert_cases(spark, counts.quoted_count, cases | invalid_cases)


def test_normalised_trims_all_unicode_whitespace(spark):
    cases = {
        f"{text.WHITE_SPACE}Ab C{text.WHITE_SPACE}": "ab c",
        "É ΟΣ": "é ος",
        "\x1fa": "\x1fa",
    }
    assert_cases(spark, text.normalised, cases | {None: None})


def test_emoji_are_removed_with_their_modifiers(spark):
    cases = {
        "a👍🏾b": "ab",
        "👨\u200d👩\u200d👧": "",
        "🇳🇬☀\ufe0f": "",
        "© 日本": "© 日本",
        None: None,
    }
    assert_cases(spark, lambda value: text.delete(value, text.EMOJI), cases)


def test_strips_leading_at_signs_and_trailing_slashes(spark):
    assert_cases(
        spark, text.without_leading_at, {"@@a@": "a@", "a\n@b": "a\n@b", "@": ""}
    )
    assert_cases(
        spark,
        text.without_trailing_slashes,
        {"a//b///": "a//b", "//": "", "a/\n": "a/\n"},
    )


def test_to_single_line_truncates_by_code_points(spark):
    cases = {" a\xa0\n b ": "a b", "😀😀😀😀😀😀": "😀😀😀😀", None: ""}
    assert_cases(spark, lambda value: text.to_single_line(value, max_length=4), cases)


def test_hashtags_and_mentions(spark):
    assert_cases(
        spark, text.hashtags, {"a#B#c #b ## #é_1!": ["b", "c", "é_1"], "#İx": ["i̇x"]}
    )
    assert_cases(
        spark,
        text.mentioned_accounts,
        {"x@Ab.c.. @... @ab.c@d @é": ["ab.c", "d"], None: None},
    )


def test_iso_instant(spark):
    noon = datetime(2025, 1, 31, 12)
    valid = [
        "2025-01-31T12:00:00Z",
        "2025-01-31 13:30:00+01:30",
        "2025-01-31T07:00:00.0-0500",
    ]
    invalid = [
        "2025-01-31T12:00:00",
        "2025-01-31",
        "2025-02-30T12:00:00Z",
        "now",
        "",
        None,
    ]
    assert_cases(
        spark, times.iso_instant, dict.fromkeys(valid, noon) | dict.fromkeys(invalid)
    )
    assert_cases(
        spark, times.zulu_instant, dict.fromkeys(valid + invalid) | {valid[0]: noon}
    )


@pytest.mark.parametrize(
    "function, sunday_night, monday_morning",
    [
        (times.utc_day, date(2025, 8, 31), date(2025, 9, 1)),
        (times.utc_week, date(2025, 8, 25), date(2025, 9, 1)),
        (times.utc_month, date(2025, 8, 1), date(2025, 9, 1)),
        (times.utc_hour, datetime(2025, 8, 31, 23), datetime(2025, 9, 1)),
        (times.utc_hour_of_day, 23, 0),
    ],
)
def test_calendar_functions_use_utc(spark, function, sunday_night, monday_morning):
    cases = {
        "2025-08-31T23:59:59.999999Z": sunday_night,
        "2025-09-01T00:00:00Z": monday_morning,
    }
    assert_cases(spark, lambda value: function(times.iso_instant(value)), cases)


def test_recency_limit_ignores_daylight_saving(spark):
    now = times.iso_instant(F.lit("2025-06-30T12:00:00Z"))
    cases = {"2025-01-01T12:00:00Z": True, "2025-01-01T11:59:59.999999Z": False}
    assert_cases(
        spark, lambda value: times.is_recent(times.iso_instant(value), now, 180), cases
    )


def test_instagram_handles(spark):
    cases = {
        "https://instagram.example/Ab/reel/1": ("Ab", "Ab"),
        "https://www.instagram.example/ab?hl=en": ("ab?hl=en", "ab"),
        "/url?q=https://www.instagram.example/ab/": ("www.instagram.example", None),
        "https://evil.example/ab/instagram.example": ("ab", None),
        "https://instagram.example/p?x": ("p?x", None),
        "https://instagram.example/explore/": (None, None),
        "https://instagram.example/": (None, None),
        "instagram.example": (None, None),
    }
    for index, function in enumerate(
        [links.instagram_handle, links.strict_instagram_handle]
    ):
        actual = evaluate(
            spark, lambda href: function(href, "instagram.example"), cases
        )
        assert actual == [expected[index] for expected in cases.values()]


def test_x_handle_must_be_at_end_of_url(spark):
    unmatched_urls = [
        "https://x.example/a/",
        "https://x.example/a?b",
        "https://x.example/a\n",
        "xyexample/a",
    ]
    cases = {"https://max.example/A.b_1": "A.b_1"} | dict.fromkeys(unmatched_urls)
    assert_cases(spark, lambda href: links.x_handle(href, "x.example"), cases)


INVALID_JSON_OBJECTS = [
    '{"a":1} x',
    '{"a":1}}',
    '{"a":1}]}',
    '{"a":1},{"a":2}',
    '{"a":1}{"a":2}',
    '[{"a":1}]',
    '{"a":1,"b":"cut',
    '{"a":1,}',
    "{'a':1}",
    '{"a":NaN}',
    '{"b":tru,"a":1}',
    '{"b":"\n"}',
    "null",
    "5",
    "",
    "<h1>Down</h1>",
    None,
]


def test_parse_json_object_accepts_only_a_single_complete_object(spark):
    cases = {' {"a":1,"z":[{}]}\n': {"a": 1, "b": None}, "{}": {"a": None, "b": None}}
    cases['{"a":"mistyped","b":"kept"}'] = {"a": None, "b": "kept"}
    cases |= dict.fromkeys(INVALID_JSON_OBJECTS)
    assert_cases(
        spark,
        lambda body: payloads.parse_json_object(body, "a: bigint, b: string"),
        cases,
    )


def test_parse_json_object_matches_stdlib_on_fuzzed_input(spark):
    valid_json = json.dumps(
        {"a": 12, "list": [{"b": "é\n"}, {"z": [1.5, True, {"y": None}]}]}
    )
    rng, cases = random.Random(9), {}
    for _ in range(3_000):
        offset = rng.randrange(len(valid_json))
        inserted = rng.choice(["", *"{}[]\",:\\ 0-e.'\n"])
        body = valid_json[:offset] + inserted + valid_json[offset + rng.randrange(2) :]
        try:
            cases[body] = isinstance(json.loads(body), dict)
        except ValueError:
            cases[body] = False
    fields = "a: bigint, list: array<struct<b: string>>"
    assert_cases(
        spark, lambda body: payloads.parse_json_object(body, fields).isNotNull(), cases
    )


def test_extract_leaf_paths(spark):
    cases = {
        '{"b":[[1],{"\\u0063":""}],"a":false,"n":null,"e":{},"l":[]}': [
            "a",
            "b[].c",
            "b[][]",
        ],
        '{"k":' * 60 + "1" + "}" * 60: [".".join("k" * 60)],
        '{"k":' * 8 + '[null,{},"[]"]' + "}" * 8: [".".join("k" * 8) + "[]"],
        '{"k":' * 8 + "null" + "}" * 8: [],
        '{"a":1,"a" :2,"b":{"1:c":"\\":","":1e999,"d":1e-999}}': [
            "a",
            "b.",
            "b.1:c",
            "b.d",
        ],
        "{}": [],
    }
    cases |= dict.fromkeys(INVALID_JSON_OBJECTS)
    bodies_df = spark.createDataFrame(
        enumerate(cases), "case int, body string"
    ).coalesce(1)
    paths_df = json_paths.extract_leaf_paths(
        bodies_df.selectExpr("*", "1 AS one"), "body", {"one": "max"}
    )
    paths_by_case = dict(
        paths_df.groupBy("case").agg({"path": "collect_list"}).collect()
    )
    assert {case: sorted(paths) for case, paths in paths_by_case.items()} == {
        case: paths for case, paths in enumerate(cases.values()) if paths is not None
    }
