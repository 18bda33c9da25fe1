"""DataFrame operators: filters, grouped aggregates and rankings."""

from shoplens.operators.aggregates import count_by, counts_for, distinct_counts, sum_by, type_counts
from shoplens.operators.filters import of_type, where_equal
from shoplens.operators.ranking import bottom_k, rank_by, ranking_order, top_k, top_k_per_group

__all__ = [
    "bottom_k",
    "count_by",
    "counts_for",
    "distinct_counts",
    "of_type",
    "rank_by",
    "ranking_order",
    "sum_by",
    "top_k",
    "top_k_per_group",
    "type_counts",
    "where_equal",
]
