"""Spark jobs for governed student records.

Use :mod:`rollvault.jobs` and :mod:`rollvault.streaming` to run a job on directories of tables, or
:mod:`rollvault.plans` to apply the same logic to your own DataFrames.
"""

from rollvault.functions.crypto import Key, Secret
from rollvault.policy import AccessDenied, Principal
from rollvault.session import build_session
from rollvault.sources.store import Store, open_store

__all__ = [
    "AccessDenied",
    "Key",
    "Principal",
    "Secret",
    "Store",
    "build_session",
    "open_store",
]
