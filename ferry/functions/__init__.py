"""Column expressions shared by the operators."""

from ferry.functions.columns import (
    artifact_file_name,
    fold,
    fold_trim,
    like_whole,
    minutes_between,
    op_code,
    seconds_between,
)

__all__ = [
    "artifact_file_name",
    "fold",
    "fold_trim",
    "like_whole",
    "minutes_between",
    "op_code",
    "seconds_between",
]
