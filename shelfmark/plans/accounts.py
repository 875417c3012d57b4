"""Jobs that manage the service's user accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, isnotnull, lit

from shelfmark.errors import SchemaError
from shelfmark.operators import accounts, changes, records
from shelfmark.sources.account_index import AccountIndex
from shelfmark.sources.feedback_store import read_feedback
from shelfmark.sources.feedback_table import FeedbackTable
from shelfmark.sources.storage import Output, materialize
from shelfmark.sources.tables import TABLE_SCHEMAS, read_table


def create_users(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    administrator: str = accounts.DEFAULT_ADMIN_EMAIL,
) -> DataFrame:
    """Create the initial administrator and every requested account whose email is not already in use.

    Subsequent runs start from the previous output table, so account ids remain stable.
    """
    output = Output.at(spark, output_dir)
    users = read_table(
        spark, output.folder if output.numbers() else input_dir, "api_users"
    )
    new_users, rejected_calls = accounts.create(
        users, read_table(spark, input_dir, "api_calls"), administrator
    )
    all_users = users.withColumn("is_new", lit(False)).unionByName(
        new_users.withColumn("is_new", lit(True))
    )
    return _write_results(all_users, rejected_calls, output)


def update_users(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply logged partial updates to the accounts, enforcing email uniqueness."""
    users = read_table(spark, input_dir, "api_users")
    validated_calls = materialize(
        accounts.validate_updates(users, read_table(spark, input_dir, "api_calls"))
    )
    rejected_calls = changes.get_rejected_calls(validated_calls, "user_id")
    return _write_results(
        accounts.update(users, validated_calls),
        rejected_calls,
        Output.at(spark, output_dir),
    )


def user_page(
    spark: SparkSession,
    input_dir: str,
    email: str | None = None,
    skip: int = 0,
    limit: int = 100,
) -> DataFrame:
    """Return one page of accounts ordered by id, optionally filtered by ``email``."""
    users = read_table(spark, input_dir, "api_users")
    return changes.page(
        users.filter(col("email") == email) if email else users, "user_id", skip, limit
    )


def lookup_by_id(
    spark: SparkSession,
    input_dir: str,
    kind: str | None = None,
    record_id: int | None = None,
    index_dir: str | None = None,
    table_dir: str | None = None,
) -> DataFrame:
    """Fetch the account and feedback records referenced by logged API calls, and flag ids that do not exist.

    Pass ``kind`` ('user' or 'feedback') and ``record_id`` to look up one record, even if no call references it.
    ``index_dir`` points to the output of ``index_accounts`` and ``table_dir`` to a persisted feedback table. Each
    replaces the corresponding input table, and reads are pruned to the buckets or ranges containing a requested id.
    """
    calls = read_table(spark, input_dir, "api_calls")
    if kind is None and record_id is None:
        requested = records.count_requested_ids(calls)
    elif kind not in records.ID_COLUMNS or record_id is None:
        raise SchemaError(
            f"a single lookup takes a record_id and a kind: {' or '.join(records.ID_COLUMNS)}"
        )
    else:
        requested = calls.filter(col(records.ID_COLUMNS[kind]) == record_id).agg(
            lit(kind).alias("kind"),
            lit(record_id).cast("bigint").alias("record_id"),
            count_distinct("call_id").alias("n_calls"),
        )
    if index_dir or table_dir:
        requested = materialize(requested)
    if index_dir:
        users = AccountIndex.open(spark, index_dir).with_ids(
            records.select_ids_by_kind(requested, "user")
        )
    else:
        users = read_table(spark, input_dir, "api_users")
    if table_dir:
        feedback_table = FeedbackTable.open(Output(spark, table_dir))
        feedback = feedback_table.with_ids(
            records.select_ids_by_kind(requested, "feedback")
        ).select(*TABLE_SCHEMAS["prediction_feedback"])
    else:
        feedback = read_feedback(spark, input_dir)
    tables = {"user": users, "feedback": feedback}
    if record_id is not None:
        tables = {
            name: table.filter(col(records.ID_COLUMNS[name]) == record_id)
            for name, table in tables.items()
        }
    return records.fetch_records(requested, tables)


def index_accounts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index accounts by id and email, then use the index to look up each email requested in the API calls.

    ``find_account`` serves point lookups from the output directory.
    """
    index = AccountIndex.build(
        read_table(spark, input_dir, "api_users"), Output.at(spark, output_dir)
    )
    emails = materialize(
        accounts.count_requested_emails(read_table(spark, input_dir, "api_calls"))
    )
    joined = emails.join(index.holders_of(emails), "email", "left").withColumn(
        "is_found", isnotnull("user_id")
    )
    return joined.select(
        "email", "n_calls", "is_found", "user_id", "is_active", "is_admin"
    )


def find_account(
    spark: SparkSession,
    index_dir: str,
    user_id: int | None = None,
    email: str | None = None,
) -> DataFrame:
    """Fetch one account by id or email from the output of ``index_accounts``, reading only one or two row groups."""
    if (user_id is None) == (email is None):
        raise SchemaError("name either a user_id or an email")
    index = AccountIndex.open(spark, index_dir)
    return index.with_id(user_id) if email is None else index.with_email(email)


def audit_call_rights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count authorized and unauthorized API calls per caller, based on the account's flags."""
    return accounts.audit_permissions(
        read_table(spark, input_dir, "api_calls"),
        read_table(spark, input_dir, "api_users"),
    )


def _write_results(
    users: DataFrame, rejected_calls: DataFrame, output: Output
) -> DataFrame:
    """Write users to ``api_users.parquet`` and rejected calls to ``refused``, and return the written users."""
    output.publish({"api_users.parquet": users, "refused": rejected_calls})
    return output.read_latest("api_users.parquet", users.schema)
