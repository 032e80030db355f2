"""Spark-based sales reporting for a goods distributor."""

from depotbook.rules import Rules
from depotbook.session import build_session, local_session
from depotbook.sources.tables import InputError, Tables

__all__ = ["InputError", "Rules", "Tables", "build_session", "local_session"]
