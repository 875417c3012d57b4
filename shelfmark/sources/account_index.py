"""Account lookup tables: keyed by id, with a secondary index from email address to id."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators.skew import estimate_broadcast_size
from shelfmark.sources.lookup_table import LookupTable
from shelfmark.sources.storage import Output, resolve_current_folder, materialize


@dataclass(frozen=True)
class AccountIndex:
    """``accounts`` keyed by ``user_id`` and the ``addresses`` email index, committed together for consistency."""

    accounts: LookupTable
    addresses: LookupTable

    @classmethod
    def build(cls, users: DataFrame, output: Output) -> AccountIndex:
        """Build and publish the index from the current snapshot of all accounts."""
        _, n_bytes = estimate_broadcast_size(users, "email")
        email_index_writer = LookupTable.writer(
            users.select("email", "user_id"), "email", n_bytes
        )
        output.publish(
            {
                "accounts": LookupTable.writer(users, "user_id", n_bytes),
                "addresses": email_index_writer,
            }
        )
        return cls.open(output.spark, output.folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> AccountIndex:
        """Open the latest index in an output folder."""
        folder = resolve_current_folder(spark, folder)
        return cls(
            *(
                LookupTable.open(spark, f"{folder}/{name}")
                for name in cls.__dataclass_fields__
            )
        )

    def with_id(self, user_id: int) -> DataFrame:
        """Return the account with this id, or an empty DataFrame."""
        return self.accounts.with_keys([user_id])

    def with_ids(self, ids_df: DataFrame) -> DataFrame:
        """Return the accounts whose ``user_id`` is in the materialized ``ids_df``, reading only their buckets."""
        return self.accounts.around(ids_df).join(ids_df, "user_id", "semi")

    def with_email(self, email: str) -> DataFrame:
        """Return the account with this exact email, or an empty DataFrame. If several match, use the lowest id."""
        matches = self.addresses.with_keys([email]).orderBy("user_id").take(1)
        return self.accounts.with_keys([row.user_id for row in matches])

    def holders_of(self, emails_df: DataFrame) -> DataFrame:
        """Return the accounts whose ``email`` is in ``emails_df``, a materialized DataFrame of distinct emails."""
        return self.with_ids(
            materialize(
                self.addresses.around(emails_df)
                .join(emails_df, "email", "semi")
                .select("user_id")
            )
        )
