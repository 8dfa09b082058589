"""Multi-tenant attendance groups, roll-ups and headcount estimates on Spark."""

from musterline.rules import Rules, StatusMap
from musterline.session import build_session
from musterline.sources.tables import Export, Tables
from musterline.sources.warehouse import Warehouse

__all__ = ["Export", "Rules", "StatusMap", "Tables", "Warehouse", "build_session"]
