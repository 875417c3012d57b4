"""Create and update user accounts from the service's call log, and audit caller permissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from shelfmark.functions.columns import with_pushdown_barrier, create_single_row_df
from shelfmark.functions.payloads import as_email, as_flag, is_present
from shelfmark.operators.changes import (
    apply_updates,
    calls_with_body,
    flaw,
    sets_null,
    field_update,
)
from shelfmark.operators.numbering import next_id, number_rows
from shelfmark.operators.skew import join_salted
from shelfmark.sources.storage import materialize

DEFAULT_ADMIN_EMAIL = "admin@service.example"

_FIELDS = ("email", "is_active", "is_admin")


def create(
    users: DataFrame, calls: DataFrame, admin_email: str = DEFAULT_ADMIN_EMAIL
) -> tuple[DataFrame, DataFrame]:
    """Return the new accounts for the initial admin and the 'create_user' calls, along with the rejected calls.

    The earliest request for each email is accepted. The admin's request has a null call ID, so it sorts first.
    """
    raw_is_admin = col("body.is_admin")
    field_exprs = {
        "email": as_email(col("body.email")),
        "is_admin": when(raw_is_admin.isNull(), False).otherwise(as_flag(raw_is_admin)),
    }
    requests = materialize(
        calls_with_body(calls, ["create_user"], list(field_exprs))
        .withColumns(field_exprs)
        .select(
            "call_id",
            *field_exprs,
            flaw(isnull("email") | isnull("is_admin")).alias("flaw"),
        )
        .distinct()
    )
    admin = create_single_row_df(
        users.sparkSession,
        {"email": admin_email, "is_admin": True},
        "email string, is_admin boolean",
    )
    valid_requests = requests.filter("flaw IS NULL").unionByName(
        admin, allowMissingColumns=True
    )
    earliest = valid_requests.groupBy("email").agg(
        F.min(struct("call_id", "is_admin")).alias("claim")
    )
    accepted = earliest.join(users, "email", "anti").select("email", "claim.*")
    created = number_rows(accepted, ["call_id"], "user_id", next_id(users, "user_id"))
    rejected = requests.join(created, "call_id", "anti").selectExpr(
        "call_id", "coalesce(flaw, 'email_taken') AS reason"
    )
    return (
        created.selectExpr("user_id", "email", "true AS is_active", "is_admin"),
        rejected,
    )


def validate_updates(users: DataFrame, calls: DataFrame) -> DataFrame:
    """Return deduplicated 'update_user' calls with their field updates and, if rejected, a ``reason``."""
    parsers = zip(_FIELDS, (as_email, as_flag, as_flag))
    field_updates = {
        name: field_update(name, parse(col(f"body.{name}"))) for name, parse in parsers
    }
    is_invalid = (
        sets_null("email")
        | sets_null("is_admin")
        | (sets_null("is_active") & is_present(col("body.is_active")))
    )
    parsed = materialize(
        calls_with_body(calls, ["update_user"], _FIELDS)
        .withColumns(field_updates)
        .select("call_id", "user_id", *_FIELDS, flaw(is_invalid).alias("flaw"))
        .distinct()
    )
    joined = join_salted(
        parsed,
        users.selectExpr("user_id", "true AS is_stored"),
        "user_id",
        "left",
        salt_by="call_id",
    )
    updates = joined.selectExpr(
        "call_id", "user_id", *_FIELDS, "IF(is_stored, flaw, 'unknown_user') AS reason"
    )
    requests = updates.filter("reason IS NULL AND email IS NOT NULL").withColumn(
        "email", col("email.value")
    )
    conflicts = _find_email_conflicts(
        requests.select("email", "user_id", "call_id"), users
    ).withColumn("clash", lit("email_taken"))
    return (
        updates.join(conflicts, "call_id", "left")
        .withColumn("reason", coalesce("reason", "clash"))
        .drop("clash")
    )


def update(users: DataFrame, validated_calls: DataFrame) -> DataFrame:
    """Apply the calls accepted by ``validate_updates`` and add each account's ``n_updates``."""
    return apply_updates(
        users, validated_calls.filter("reason IS NULL"), "user_id", _FIELDS
    )


def count_requested_emails(calls: DataFrame) -> DataFrame:
    """Count the distinct calls (``n_calls``) that request each well-formed ``email``."""
    parsed = calls_with_body(calls, ["create_user", "update_user"], ["email"])
    requests = parsed.select(
        "call_id", with_pushdown_barrier(email=as_email(col("body.email")))
    ).filter("email IS NOT NULL")
    return requests.groupBy("email").agg(count_distinct("call_id").alias("n_calls"))


def audit_permissions(calls: DataFrame, users: DataFrame) -> DataFrame:
    """Count distinct calls by caller and ``verdict``, aggregating to at most two rows per caller before the join."""
    needs_admin = (col("operation") != "create_feedback").alias("needs_admin")
    by_caller = (
        calls.select("call_id", "caller_id", "sent_at", needs_admin)
        .distinct()
        .groupBy("caller_id", "needs_admin")
        .agg(count("*").alias("n_calls"), F.max("sent_at").alias("last_sent_at"))
    )
    verdict = expr("""CASE WHEN email IS NULL THEN 'unknown'
                WHEN is_active IS NOT TRUE THEN 'inactive'
                WHEN needs_admin AND is_admin IS NOT TRUE THEN 'not_admin'
                ELSE 'allowed' END""")
    return (
        by_caller.join(
            users.withColumnRenamed("user_id", "caller_id"), "caller_id", "left"
        )
        .groupBy("caller_id", verdict.alias("verdict"), "email")
        .agg(
            F.sum("n_calls").alias("n_calls"),
            F.max("last_sent_at").alias("last_sent_at"),
        )
    )


def _find_email_conflicts(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Return the ``call_id`` of each request for an email that another account owns or requested earlier.

    Existing emails count as requests with a null call ID, so they sort first. Once a second account requests an
    email, that request and all later ones conflict. Each task emits only the first two accounts per email.
    """
    all_requests = requests.unionByName(
        users.select("email", "user_id"), allowMissingColumns=True
    )
    requesters = all_requests.groupBy("email", "user_id").agg(
        F.min(struct("call_id"))["call_id"].alias("call_id")
    )
    rank = row_number().over(Window.partitionBy("email").orderBy("call_id"))
    cutoffs = (
        requesters.withColumn("place", rank)
        .filter("place = 2")
        .selectExpr("email", "call_id AS contested_from")
    )
    joined = join_salted(requests, cutoffs, "email", "inner", salt_by="call_id")
    return joined.filter("call_id >= contested_from").select("call_id")
