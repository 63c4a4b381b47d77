"""Schema-independent ``DataFrame -> DataFrame`` operators."""

from trellis.operators.clean import (
    explode_list,
    fill_from_group,
    normalize_nulls,
    recode_values,
    value_counts,
)
from trellis.operators.dedupe import asc, asc_nulls_last, delete_duplicates_as_written, keep_first
from trellis.operators.keys import first_free_id, insert_new_keys, surrogate_key
from trellis.operators.quality import (
    count_duplicate_keys,
    drop_invalid,
    duplicate_keys,
    failed_rule,
    not_null_violations,
    orphan_rows,
    profile_rules,
)
from trellis.operators.ranking import (
    first_rank_rows_global,
    nearest_to_anchor,
    rank_with_gaps,
    rows_at_extreme,
    top_per_group,
)

__all__ = [
    "asc",
    "asc_nulls_last",
    "count_duplicate_keys",
    "delete_duplicates_as_written",
    "drop_invalid",
    "duplicate_keys",
    "explode_list",
    "failed_rule",
    "fill_from_group",
    "first_free_id",
    "first_rank_rows_global",
    "insert_new_keys",
    "keep_first",
    "nearest_to_anchor",
    "normalize_nulls",
    "not_null_violations",
    "orphan_rows",
    "profile_rules",
    "rank_with_gaps",
    "recode_values",
    "rows_at_extreme",
    "surrogate_key",
    "top_per_group",
    "value_counts",
]
