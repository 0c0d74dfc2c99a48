"""Load, validate and analyse issue tracker data, and assign tickets, with Spark."""

from ticketlens.model import Tracker
from ticketlens.session import build_session
from ticketlens.sources.store import Store
from ticketlens.sources.tables import read_tracker

__all__ = ["Store", "Tracker", "build_session", "read_tracker"]
