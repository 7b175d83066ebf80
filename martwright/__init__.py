"""Marketplace analytics on Spark: validated loads, marts, reports, live tables and models."""

from martwright.marts.marketplace import Marketplace
from martwright.session import build_session
from martwright.sources.scratch import scratch_scope
from martwright.sources.store import Store, open_layer, register_warehouse

__all__ = [
    "Marketplace",
    "Store",
    "build_session",
    "open_layer",
    "register_warehouse",
    "scratch_scope",
]
