"""Tests for account lookups, which scan a bounded part of the index. All email addresses are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfmark.errors import MissingDataError, SchemaError
from shelfmark.plans.accounts import find_account, lookup_by_id
from shelfmark.sources.tables import read_table


def test_lookup_requires_one_key_and_an_index(spark, awkward_dir):
    with pytest.raises(SchemaError, match="either"):
        find_account(spark, awkward_dir)
    with pytest.raises(MissingDataError, match="no index"):
        find_account(spark, awkward_dir, user_id=1)
