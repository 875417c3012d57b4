"""Tests comparing the feedback and account jobs with a sequential replay of the API call log."""

import itertools
import json
import re
from collections import Counter, defaultdict

import pytest

from shelfmark.operators import changes
from shelfmark.plans import accounts, feedback
from tests.support import plain
from tests.support.compare import assert_rows, index_by_key, records
from tests.support.tables import (
    list_commits,
    read_output_json_lines,
    load,
    write_tables,
    read_output_table,
)

CATEGORY_FIELDS = ("real_category_id", "pred_category_id")


class RejectedCallError(Exception):
    """Raised when an API call is rejected; the message is the rejection reason."""


def require(condition, reason="bad_field"):
    if not condition:
        raise RejectedCallError(reason)


def parse_body(call):
    try:
        body = json.loads(call["payload"] or "")
    except ValueError:
        body = None
    require(isinstance(body, dict), "bad_json")
    return body


def as_id(value):
    require(
        type(value) is int or (isinstance(value, str) and re.fullmatch("[0-9]+", value))
    )
    require(-(2**63) <= int(value) < 2**63)
    return int(value)


def parse_version(value, default="1.0"):
    require(isinstance(value, str | None))
    return value or default


def is_email(value):
    return isinstance(value, str) and re.fullmatch(r"[^@\s]+@[^@\s]+", value)


def process_calls(input_dir, operations, handler):
    """Pass deduplicated calls for ``operations`` to ``handler`` in order and return rejection reasons by call ID."""
    rejections = {}
    for call in plain.distinct(load(input_dir, "api_calls"), "call_id"):
        try:
            if call["operation"] in operations:
                handler(call)
        except RejectedCallError as error:
            rejections[call["call_id"]] = str(error)
    return rejections


def read_rejection_reasons(output_dir):
    return {
        call_id: row["reason"]
        for call_id, row in index_by_key(
            read_output_table(output_dir, "refused"), "call_id"
        ).items()
    }


@pytest.mark.parametrize(
    ("version", "by_posted_version"), [("1.0", False), ("2.0", False), ("1.0", True)]
)
def test_ingest_matches_sequential_replay(
    spark, input_dir, output_dir, version, by_posted_version
):
    existing = load(input_dir, "prediction_feedback")
    created = []
    seen_keys = {
        (row["product_id"], row["model_version"] or version) for row in existing
    }
    first_id = max(row["feedback_id"] for row in existing) + 1

    def handle_create(call):
        body = parse_body(call)
        product_id, *category_ids = (
            as_id(body.get(name)) for name in ("product_id", *CATEGORY_FIELDS)
        )
        posted_version = parse_version(body.get("model_version"), version)
        require(
            (product_id, posted_version if by_posted_version else version)
            not in seen_keys,
            "duplicate",
        )
        seen_keys.add((product_id, posted_version))
        created.append(
            (
                first_id + len(created),
                product_id,
                posted_version,
                *category_ids,
                call["call_id"],
            )
        )

    rejections = process_calls(input_dir, ["create_feedback"], handle_create)
    feedback.ingest_feedback(spark, input_dir, output_dir, version, by_posted_version)
    assert_rows(read_output_table(output_dir, "added"), created)
    assert read_rejection_reasons(output_dir) == rejections


def test_incremental_ingest_is_idempotent(spark, awkward_dir, tmp_path, output_dir):
    initial_calls = [
        call for call in load(awkward_dir, "api_calls") if call["call_id"] < 400
    ]
    initial_dir = write_tables(
        tmp_path / "early",
        api_calls=initial_calls,
        prediction_feedback=load(awkward_dir, "prediction_feedback"),
    )
    full_load = index_by_key(feedback.ingest_feedback(spark, awkward_dir), "call_id")
    feedback.ingest_feedback(spark, initial_dir, output_dir)
    for _ in range(2):
        assert (
            index_by_key(
                feedback.ingest_feedback(spark, awkward_dir, output_dir), "call_id"
            )
            == full_load
        )
    assert (
        read_output_table(output_dir, "added")
        == read_output_table(output_dir, "refused")
        == []
    )
    n_created = sum(row["outcome"] == "created" for row in full_load.values())
    accuracy_rows = records(feedback.feedback_accuracy(spark, output_dir))
    assert (
        sum(row["n_rows"] for row in accuracy_rows)
        == len(load(awkward_dir, "prediction_feedback")) + n_created
    )


def test_invalid_posts_are_quarantined_with_payload(spark, awkward_dir, output_dir):
    parsed = records(feedback.parse_feedback_posts(spark, awkward_dir, output_dir))
    payloads = {
        call["call_id"]: call["payload"] for call in load(awkward_dir, "api_calls")
    }
    invalid = [
        (row["call_id"], row["outcome"], payloads[row["call_id"]])
        for row in parsed
        if row["outcome"] != "ok"
    ]
    assert_rows(read_output_table(output_dir, "refused"), invalid)


def test_approx_distinct_counts_are_within_five_percent(spark, input_dir):
    posts = defaultdict(list)

    def handle_create(call):
        body = parse_body(call)
        product_id, *_ = (
            as_id(body.get(name)) for name in ("product_id", *CATEGORY_FIELDS)
        )
        posts[parse_version(body.get("model_version"))].append(
            (product_id, call["caller_id"])
        )

    process_calls(input_dir, ["create_feedback"], handle_create)
    estimates = {
        version: counts
        for version, *counts in feedback.approx_feedback_reach(
            spark, input_dir
        ).collect()
    }
    assert estimates.keys() == posts.keys()
    for version, (n_posts, *distinct_counts) in estimates.items():
        assert n_posts == len(posts[version])
        assert distinct_counts == pytest.approx(
            [len(set(values)) for values in zip(*posts[version])], rel=0.05, abs=2
        )


def replay_calls(input_dir, version):
    """Apply feedback inserts, updates and deletes sequentially; return the final rows and rejection reasons."""
    existing = {
        row["feedback_id"]: row | {"last_call_id": None}
        for row in load(input_dir, "prediction_feedback")
    }
    rows_by_product = defaultdict(list)
    new_ids = itertools.count(max(existing, default=0) + 1)
    for row in existing.values():
        rows_by_product[row["product_id"]].append(row)
    parsers = {
        "model_version": lambda value: parse_version(value, version),
        **dict.fromkeys(CATEGORY_FIELDS, as_id),
    }

    def handle_create(call):
        body = parse_body(call)
        values = {
            name: parse(body.get(name))
            for name, parse in {"product_id": as_id, **parsers}.items()
        }
        rows = rows_by_product[values["product_id"]]
        require(
            all(row["model_version"] not in ("", version) for row in rows), "duplicate"
        )
        rows.append(
            {"feedback_id": next(new_ids), **values, "last_call_id": call["call_id"]}
        )

    def handle_change(call):
        require(call["feedback_id"] in existing, "unknown_row")
        row = existing[call["feedback_id"]]
        if call["operation"] == "remove_feedback":
            rows_by_product[row["product_id"]].remove(existing.pop(call["feedback_id"]))
        else:
            values = {
                name: parsers[name](value)
                for name, value in parse_body(call).items()
                if name in parsers
            }
            row |= values | {"last_call_id": call["call_id"]}

    handlers = {
        "create_feedback": handle_create,
        "update_feedback": handle_change,
        "remove_feedback": handle_change,
    }
    rejections = process_calls(
        input_dir, handlers, lambda call: handlers[call["operation"]](call)
    )
    return [
        tuple(row.values()) for rows in rows_by_product.values() for row in rows
    ], rejections


def test_export_is_partitioned_by_version(spark, awkward_dir, output_dir):
    feedback.export_feedback_json(spark, awkward_dir, output_dir)
    versions_by_partition = {
        path.name: {
            row["model_version"]
            for row in read_output_json_lines(output_dir, f"feedback/{path.name}")
        }
        for path in list_commits(output_dir)[0].glob("feedback/version=*")
    }
    assert versions_by_partition["version=1.0"] == {"1.0"}
    versions = {
        row["model_version"] or "1.0"
        for row in load(awkward_dir, "prediction_feedback")
    }
    assert sorted(map(sorted, versions_by_partition.values())) == [
        [version] for version in sorted(versions)
    ]


def test_unfiltered_pagination_returns_each_row_once(spark, awkward_dir):
    pages = [
        records(feedback.feedback_page(spark, awkward_dir, None, offset, 300))
        for offset in (0, 300, 600, 900)
    ]
    expected = plain.distinct(load(awkward_dir, "prediction_feedback"), "feedback_id")
    assert [row for page in pages for row in page] == expected


def test_pagination_with_large_offset(spark):
    df = spark.range(60_000).selectExpr("-3 * id AS key")
    assert [row.key for row in changes.page(df, "key", 59_997, 5).collect()] == [
        -6,
        -3,
        0,
    ]


def test_account_lookup_by_email_is_case_sensitive(spark, awkward_dir):
    assert [
        row.user_id
        for row in accounts.user_page(spark, awkward_dir, "u3@shop.example").collect()
    ] == [6]
    assert accounts.user_page(spark, awkward_dir, "U3@shop.example").isEmpty()


def test_create_users_matches_sequential_replay(spark, input_dir, output_dir):
    users = {
        row["email"]: (*row.values(), False) for row in load(input_dir, "api_users")
    }

    def insert_if_absent(email, is_admin):
        users.setdefault(
            email, (max(users.values())[0] + 1, email, True, is_admin, True)
        )

    def handle_create(call):
        body = {"is_admin": False, **parse_body(call)}
        require(is_email(body.get("email")) and isinstance(body["is_admin"], bool))
        require(body["email"] not in users, "email_taken")
        insert_if_absent(body["email"], body["is_admin"])

    insert_if_absent("admin@service.example", True)
    rejections = process_calls(input_dir, ["create_user"], handle_create)
    assert_rows(accounts.create_users(spark, input_dir, output_dir), users.values())
    assert read_rejection_reasons(output_dir) == rejections
    rerun_df = accounts.create_users(spark, input_dir, output_dir)
    assert_rows(rerun_df, [(*user[:-1], False) for user in users.values()])


def test_update_users_matches_sequential_replay(spark, input_dir, output_dir):
    users = index_by_key(load(input_dir, "api_users"), "user_id")
    n_updates = Counter()
    user_ids_by_email = {row["email"]: {user_id} for user_id, row in users.items()}

    def handle_update(call):
        user_id = call["user_id"]
        require(user_id in users, "unknown_user")
        body = {
            name: value
            for name, value in parse_body(call).items()
            if name in ("email", "is_active", "is_admin")
        }
        require(
            isinstance(body.get("is_active"), bool | None)
            and isinstance(body.get("is_admin", False), bool)
        )
        if "email" in body:
            require(is_email(body["email"]))
            user_ids_by_email.setdefault(body["email"], set()).add(user_id)
            require(user_ids_by_email[body["email"]] == {user_id}, "email_taken")
        users[user_id] |= body
        n_updates[user_id] += 1

    rejections = process_calls(input_dir, ["update_user"], handle_update)
    assert_rows(
        accounts.update_users(spark, input_dir, output_dir),
        [(*row.values(), n_updates[user_id]) for user_id, row in users.items()],
    )
    assert read_rejection_reasons(output_dir) == rejections
