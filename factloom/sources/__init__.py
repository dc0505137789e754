"""Table reading, writing, upserts and key checks."""

from .checks import (
    TableCheckError,
    assert_key,
    assert_labels,
    duplicate_keys,
    key_violations,
    label_violations,
)
from .tables import (
    materialize,
    new_table_root,
    overwrite_table,
    read_stream,
    read_table,
    read_written,
    replace_partitions,
    shared_dir,
    table_exists,
    upsert,
)

__all__ = [
    "TableCheckError",
    "assert_key",
    "assert_labels",
    "duplicate_keys",
    "key_violations",
    "label_violations",
    "materialize",
    "new_table_root",
    "overwrite_table",
    "read_stream",
    "read_table",
    "read_written",
    "replace_partitions",
    "shared_dir",
    "table_exists",
    "upsert",
]
