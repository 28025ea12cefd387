"""Reusable relational operators built from DataFrame transformations."""

from hexagone.operators.ids import gapless_ids
from hexagone.operators.relational import child_count, deal_out, greatest_per_key, lookup, top_k, with_share
from hexagone.operators.versions import distinct_rows, latest_version

__all__ = [
    "child_count", "deal_out", "distinct_rows", "gapless_ids", "greatest_per_key",
    "latest_version", "lookup", "top_k", "with_share",
]
