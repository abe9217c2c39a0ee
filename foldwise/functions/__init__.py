"""Column expressions shared by the operators."""

from foldwise.functions.hashing import seeded_hash, seeded_unit
from foldwise.functions.numbers import is_missing, is_present

__all__ = ["seeded_hash", "seeded_unit", "is_missing", "is_present"]
