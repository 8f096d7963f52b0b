"""Reporting, bulk order processing and data maintenance for an online shop, built on Apache Spark."""

from tillworks.session import build_session
from tillworks.sources.store import Change, Store

__all__ = ["Change", "Store", "build_session"]
