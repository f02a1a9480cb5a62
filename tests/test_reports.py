"""Tests for reruns and secondary outputs of the contact directory and search index jobs."""

import json
from collections import Counter
from datetime import datetime

import pytest

from creatorloom.cli import main
from creatorloom.plans.analytics import search_index
from creatorloom.plans.operations import contacts, reconciliation
from creatorloom.sources import inputs
from creatorloom.sources.warehouse import Warehouse
from tests.support.tables import (
    assert_same_rows,
    read_rows,
    collect_rows,
    sql_rows,
    write_tables,
)

# All URLs and email addresses are synthetic.
BIO = (
    "Mail Ana.B+x@Mail.example. or ana.b+x@mail.example!, (HTTPS://l.example/A?b=1&c#d...?) "
    "www. www.a http:// a@b a@b..c @ana ёж@почта.пример x@y.z/p www.me@mail.example"
)


def test_contacts_use_latest_bio_and_are_removed_with_bio_or_account(spark, tmp_path):
    def build_directory(name: str, handles: str, bios: list[tuple]) -> dict:
        responses = [
            {"seq": seq, "requested_handle": handle, "fetched_at": datetime(2025, 6, 1)}
            | {"http_status": 200, "body": json.dumps({"description": bio})}
            for seq, (handle, bio) in enumerate(bios)
        ]
        roster = [
            {"id": id_, "x_username": handle}
            for id_, handle in enumerate(handles.split())
        ]
        tables = {inputs.X_RESPONSES: responses, inputs.ROSTER: roster}
        data_dir = write_tables(tmp_path / name, tables)
        rows = contacts.creator_contact_directory(
            spark, data_dir, warehouse.root
        ).collect()
        return {(row.handle, row.contact): row.kind for row in rows}

    warehouse = Warehouse(spark)
    bios = [("Ana", BIO), ("ana", None), ("bo", "www.bo.example"), ("cy", "none")]
    assert build_directory("first", "ana bo cy di", bios) == {
        ("ana", "ana.b+x@mail.example"): "email",
        ("ana", "ёж@почта.пример"): "email",
        ("ana", "HTTPS://l.example/A?b=1&c#d"): "link",
        ("ana", "www.a"): "link",
        ("ana", "www.me@mail.example"): "link",
        ("bo", "www.bo.example"): "link",
    }
    assert warehouse.read(contacts.COVERAGE).collect() == [("x", 2, 2)]
    assert build_directory("second", "ana cy", [*bios, ("ana", "")]) == {}


def test_search_index_is_overwritten_and_self_contained(
    spark, awkward_dir, tmp_path, capsys
):
    for _ in range(2):
        postings = search_index.creator_search_index(
            spark, awkward_dir, output_dir=str(tmp_path)
        )
    expected = sql_rows("creator_search_index", awkward_dir)
    assert_same_rows(collect_rows(postings), expected)
    index = Warehouse(spark, str(tmp_path))
    users = read_rows(awkward_dir, inputs.STORED_USERS)
    num_unindexed = len(users) - len({row["user_id"] for row in expected})
    assert (
        index.snapshot(search_index.POSTINGS.area).marks["users_without_terms"]
        == num_unindexed
    )

    scores = Counter()
    for row in expected:
        scores[row["user_id"]] += row["weight"] * (row["term"] in ("vemil", "日本"))
    main(
        [
            "search",
            "VEMIL, vemil #日本 unheard",
            "--warehouse",
            index.root,
            "--limit",
            "3",
        ],
        spark,
    )
    printed = [line.split("\t")[:2] for line in capsys.readouterr().out.splitlines()]
    assert printed == [[user, f"{score:.3f}"] for user, score in scores.most_common(3)]
    assert search_index.search(index, " ?! ").collect() == []
