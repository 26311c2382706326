"""The store: catalog tables of participants and their reports, and the loads that populate them."""

from consensa.store.store import Store

__all__ = ["Store"]
