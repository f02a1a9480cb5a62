"""Test PII replacement with surrogates. All people, numbers and credentials are fictitious."""

import ipaddress
import random
import re

import pytest

from creatorloom.llm.__main__ import main
from creatorloom.llm.entities import iban_checksum, luhn_checksum, patterned_mentions
from creatorloom.llm.jobs import SURROGATE_KEY_ENV_VAR
from creatorloom.llm.names import GIVEN_NAMES, NameRecognizer
from creatorloom.llm.pii import replace_personal_data
from creatorloom.llm.surrogates import (
    NAME_ENDINGS,
    SurrogateGenerator,
    get_unicode_script,
)
from tests.llm.prose import sort_rows, make_documents_df, edge_case_rows, prose
from tests.support.tables import final_plan

KEY = b"made up for the test"
# (entity type, preceding text, value)
ENTITIES = [
    ("email", "to ", "kim.lee58@mail2.example.com"),
    ("phone", "+1 ", "(316) 555-2121"),
    ("phone", "+44 ", "20 7946 0958"),
    ("phone", "call ", "020 7946 0958"),
    ("phone", "au ", "01 23 45 67 89"),
    ("card", "é ", "4111 1111 1111 1111"),
    ("card", "", "2428694969355626"),
    ("ssn", "", "078-05-1120"),
    ("iban", "", "DE89 3704 0044 0532 0130 00"),
    ("ipv4", "😀 ", "192.0.2.17"),
    ("ipv6", "", "2001:db8::8a2e:370:7334"),
    ("secret", "password=", "e33e621ce16422a809"),
    ("secret", 'token = "', "b2738823e8272e17ae68ce8fbcf259ea"),
    ("secret", "AKIA", "MADEUPFORTHETEST"),
]


def replace_pii(spark, texts: list[str], key: bytes = KEY) -> list:
    df = make_documents_df(spark, list(enumerate(texts)))
    return sorted(replace_personal_data(df, key).collect(), key=lambda row: row.doc_id)


def stand_ins(row) -> list[str]:
    return [row.text[span.start : span.start + span.length] for span in row.replaced]


def detect_names(text: str) -> list[tuple]:
    """Return the names detected in the text alone, without corpus statistics."""
    recognizer = NameRecognizer(GIVEN_NAMES)
    detected = (
        recognizer.people(match.phrase, {}, match.led > 0)
        for match in recognizer.phrases(text)
    )
    return [part for people in detected for person in people for part in person.items()]


def masked(row) -> str:
    """Return the row's text with each surrogate replaced by an underscore."""
    text = row.text
    for span in reversed(row.replaced):
        text = f"{text[: span.start]}_{text[span.start + span.length :]}"
    return text


def shape(text: str) -> str:
    return re.sub("[0-9]", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text)))


def test_surrogates_are_valid_and_preserve_format(spark):
    rows = replace_pii(
        spark, [f"{prefix}{value}. And on" for _, prefix, value in ENTITIES]
    )
    for row, (kind, prefix, value) in zip(rows, ENTITIES, strict=True):
        [surrogate] = stand_ins(row)
        assert (row.text, row.replaced[0].kind) == (
            f"{prefix}{surrogate}. And on",
            kind,
        )
        assert surrogate != value and shape(surrogate) == shape(value)
        assert kind != "card" or luhn_checksum(surrogate.replace(" ", "")) == 0
        assert kind != "iban" or iban_checksum(surrogate.replace(" ", "")) == 1
        assert not kind.startswith("ip") or ipaddress.ip_address(surrogate)


def test_surrogates_are_consistent_across_formats_and_documents(spark):
    texts = [
        "Dr. Maria Keller (316-555-2121) said Keller's line is (316) 555-2121. Ask MARIA.",
        "Maria Keller, Kim@Example.org or kim@example.org",
    ]
    first, second = map(stand_ins, replace_pii(spark, texts))
    given, surname, phone, repeated_surname, repeated_phone, uppercase_given = first
    assert (repeated_surname, uppercase_given) == (surname, given.upper())
    assert re.sub(r"\D", "", phone) == re.sub(r"\D", "", repeated_phone)
    assert second[:2] == [given, surname] and second[2] == second[3]


def test_name_surrogates_preserve_gender_and_script(spark):
    people = [
        "Emma Stone",
        "Peter Stone",
        "Ольга Петрова",
        "Иван Петров",
        "Ελένη Παπαδοπούλου",
    ]
    for person, row in zip(people, replace_pii(spark, people)):
        (given, surname), (new_given, new_surname) = person.split(), stand_ins(row)
        script = get_unicode_script(given[0])
        gender = GIVEN_NAMES[given]
        assert {get_unicode_script(char) for char in new_given + new_surname} == {
            script
        }
        is_synthetic = new_given.endswith(NAME_ENDINGS[script][gender])
        assert GIVEN_NAMES.get(new_given, gender if is_synthetic else None) == gender
        assert new_given != given and new_surname != surname
        assert script == "LATIN" or new_surname[-2:] == surname[-2:]


def test_detects_unknown_name_and_gender_from_honorific(spark):
    text = (
        "Ask Mrs. Zelda Q. Quux or Prof. Dr. Blorp. Later Zelda left. Nobody else did."
    )
    [row] = replace_pii(spark, [text])
    assert (
        masked(row) == "Ask Mrs. _ Q. _ or Prof. Dr. _. Later _ left. Nobody else did."
    )
    assert [
        span.kind for span in row.replaced
    ] == "female_name surname surname female_name".split()


@pytest.mark.parametrize(
    "text, kinds",
    [
        ("Juan Carlos García López", "male_name male_name male_name surname"),
        ("Emma Keller Peter Stone", "female_name surname male_name surname"),
        ("MARIA KELLER MET PETER STONE", "female_name surname - male_name surname"),
        (
            "Mr Blorp Mrs Zelda Quux Dr Frob",
            "- surname - female_name surname - surname",
        ),
        ("Contact Chinedu Okafor", "- given_name surname"),
    ],
)
def test_detects_all_names_in_consecutive_capitalized_words(text, kinds):
    labeled_words = zip(text.title().split(), kinds.split(), strict=True)
    assert detect_names(text) == [
        (word, kind) for word, kind in labeled_words if kind != "-"
    ]


def test_replaces_full_names_and_preserves_common_words(spread_spark):
    expected = {
        "Mrs. Zelda Quux": "Mrs. _ _",
        "Dr. Zelda Quux": "Dr. _ _",
        "Zelda Quux": "_ _",
        "WHAT ZELDA QUUX DID": "WHAT _ _ DID",
        "Maria de la Cruz met Omar al-Rashid and Sean O'Brien.": "_ de la _ met _ al-_ and _ _.",
        "Chinedu Okafor wrote to Wei Zhang (wei.zhang@example.org).": "_ _ wrote to _ _ (_).",
        "PETER STONE SAID THE PLAN IS GOOD. The plan failed.": (
            "_ _ SAID THE PLAN IS GOOD. The plan failed."
        ),
        "Ms. Rose Brown likes a brown rose, and brown, brown rose after rose.": (
            "Ms. _ _ likes a brown rose, and brown, brown rose after rose."
        ),
        "Rose Brown Wins Prize": "_ _ Wins Prize",
        "Whoever wins, wins a prize. What a prize!": "Whoever wins, wins a prize. What a prize!",
        "Emma Keller's plan, a Keller-led one": "_ _'s plan, a _-led one",
        "BE68 5390 0754 7034 BIC X": "_ BIC X",
    }
    rows = replace_pii(spread_spark, list(expected))
    assert list(map(masked, rows)) == list(expected.values())
    assert len({" ".join(stand_ins(row)).title() for row in rows[:4]}) == 1
    assert {row.replaced[0].kind for row in rows[:4]} == {"female_name"}


def test_precision_and_recall_on_out_of_vocabulary_names(spark, record_property):
    rng = random.Random(5)
    people = [prose(rng, 2, "bb").replace(" ", "a ").title() + "o" for _ in range(150)]

    def make_sentence() -> tuple[str, str]:
        words = prose(rng, 12).split()
        person = rng.choice(people)
        apply_case = rng.choices([str.capitalize, str.title, str.upper], [18, 1, 1])[0]
        words = apply_case(" ".join(words)).split()
        words.insert(rng.randrange(12), "{}" if rng.random() < 0.1 else "and")
        template = " ".join(words) + "."
        return template.format(
            person.upper() if apply_case is str.upper else person
        ), template.format("_ _")

    texts, ground_truth = zip(
        *(map(" ".join, zip(*(make_sentence() for _ in range(20)))) for _ in range(500))
    )
    actual, expected = (
        " ".join(docs).split()
        for docs in (map(masked, replace_pii(spark, texts)), ground_truth)
    )
    label_pairs = [
        (pred[0] == "_", target[0] == "_")
        for pred, target in zip(actual, expected, strict=True)
    ]
    true_positives = label_pairs.count((True, True))
    precision, recall = (true_positives / sum(labels) for labels in zip(*label_pairs))
    record_property("precision and recall", (precision, recall))
    assert precision > 0.97 and recall > 0.97


def test_texts_are_scanned_only_once(spark):
    result_df = replace_personal_data(
        make_documents_df(spark, [(1, "kim@example.org"), (2, "no")]), KEY
    )
    assert "results(" not in final_plan(result_df)


def test_cli_does_not_fall_back_to_public_key(monkeypatch, capsys):
    monkeypatch.delenv(SURROGATE_KEY_ENV_VAR, raising=False)
    with pytest.raises(SystemExit):
        main(["pseudonymised_texts", "--data", "unread", "--output", "unwritten"])
    assert "--public-key" in capsys.readouterr().err


def test_collisions_resolve_to_unique_surrogates_absent_from_input(spread_spark):
    addresses = [".".join(str(number)) for number in range(1111, 1800)]
    originals = addresses + list(GIVEN_NAMES)
    first_candidates = [
        SurrogateGenerator(KEY, {}).propose("ipv4", address, 0) for address in addresses
    ]
    assert len(set(first_candidates)) < len(addresses)
    surrogates = [row.text for row in replace_pii(spread_spark, originals * 2)]
    assert surrogates[: len(originals)] == surrogates[len(originals) :]
    assert len(set(surrogates)) == len(originals)
    assert not set(surrogates) & set(originals)


def test_surrogates_are_deterministic_per_key(spark, spread_spark):
    texts = [prefix + value for _, prefix, value in ENTITIES]
    first_run = replace_pii(spark, texts)
    second_run = replace_pii(spread_spark, texts)
    assert first_run == second_run
    assert not {row.text for row in first_run} & {
        row.text for row in replace_pii(spark, texts, b"other")
    }


@pytest.mark.parametrize(
    "text",
    [
        "Licensed under the Apache License, Version 2.0.",
        "On 2025-06-20 at 12:30:45 it cost 1,299.00, up +3.5 points; see 999.1.1.1 and 1.2.3.4.5",
        "Pi is 3.1415926535897932 and the order is 1234567890123. A token of thanks: @someone",
        "Annals of Drama in Maryland",
        "From Los Angeles to Stanford University, in Hong Kong on 01.02.25 10:30 or 01-02-2025",
    ],
)
def test_ordinary_text_has_no_entities(text):
    assert patterned_mentions(text) == detect_names(text) == []


def test_edge_case_rows_are_unchanged(spark):
    df = make_documents_df(
        spark, edge_case_rows() + [(1, "1" * 300_000), (2, "a." * 150_000 + "@")]
    )
    result_df = replace_personal_data(df, KEY, report_column="report")
    assert result_df.columns == [*df.columns, "report"]
    assert sort_rows(result_df.drop("report")) == sort_rows(df)
    assert replace_personal_data(df.limit(0), KEY).count() == 0


def test_handles_duplicate_rows_null_ids_and_pii_at_end_of_long_text(spark):
    text = "word " * 100_000 + "kim@example.org"
    result_df = replace_personal_data(
        make_documents_df(spark, [(1, text), (1, text), (None, text)]), KEY
    )
    ids, texts = zip(*result_df.select("doc_id", "text").collect())
    assert sorted(ids, key=str) == [1, 1, None]
    assert len(set(texts)) == 1 and "kim@" not in texts[0]
