"""Store many unrelated tabular datasets in one Spark table, with a catalog and typed views."""

from tabsheaf.dataset import Dataset, Field, UnknownDataset
from tabsheaf.session import build_session
from tabsheaf.store import Store

__all__ = ["Dataset", "Field", "Store", "UnknownDataset", "build_session"]
