"""Sales, inventory and forecasting analytics for distributors, on Apache Spark."""

from tallyard.session import build_session
from tallyard.sources.dataset import Dataset
from tallyard.sources.warehouse import Warehouse

__all__ = ["Dataset", "Warehouse", "build_session"]
