"""Retail price comparison on Spark: builds ranked price reports from stored pages and sales records."""

from pricelens.settings import OperationKinds, Selectors, Settings, Shops, Site

__all__ = ["OperationKinds", "Selectors", "Settings", "Shops", "Site"]
