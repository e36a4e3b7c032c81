"""Schemas, stage lists and shared column expressions."""

from shopsight.functions.exprs import (
    flag,
    micros_to_date,
    micros_to_hour,
    money,
    money_units,
    monday,
    param_value,
    ratio,
)
from shopsight.functions.schema import DIMS, SESSION_KEYS, STAGES

__all__ = [
    "DIMS",
    "SESSION_KEYS",
    "STAGES",
    "flag",
    "micros_to_date",
    "micros_to_hour",
    "money",
    "money_units",
    "monday",
    "param_value",
    "ratio",
]
