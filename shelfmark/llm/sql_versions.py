"""DuckDB SQL reference implementations for cross-checking the corpus jobs. Input ids must be unique and non-null."""

from importlib.resources import files

_SQL_DIR = files("shelfmark.llm") / "sql"

FIND_CONTAMINATION = (_SQL_DIR / "find_contamination.sql").read_text(encoding="utf-8")
GROUPS_WITH_LINK_COUNTS = (_SQL_DIR / "group_near_duplicates.sql").read_text(
    encoding="utf-8"
)
GROUP_NEAR_DUPLICATES = f"SELECT * EXCLUDE (n_links) FROM ({GROUPS_WITH_LINK_COUNTS})"
