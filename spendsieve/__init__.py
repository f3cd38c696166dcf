"""Advertising-spend analytics on Spark: clean feeds, maintain a fact table, and identify budget to reallocate."""

from spendsieve.errors import (
    ConcurrentCommit,
    EmptyFeed,
    LoadRefused,
    MissingColumns,
    UnknownReport,
    ValueOverflow,
)
from spendsieve.runtime import build_session
from spendsieve.scope import Scope
from spendsieve.sources.fact_table import FactTable

__all__ = [
    "ConcurrentCommit",
    "EmptyFeed",
    "FactTable",
    "LoadRefused",
    "MissingColumns",
    "Scope",
    "UnknownReport",
    "ValueOverflow",
    "build_session",
]
