"""Scalar column expressions shared by the operators."""

from daycast.functions.scalar import (
    clean_column_name,
    day_of_week,
    feature_uid,
    month_of_date,
    round_half_up,
)

__all__ = ["clean_column_name", "day_of_week", "feature_uid", "month_of_date", "round_half_up"]
