"""Incremental, multi-tenant sync of recruiting records from a paginated JSON API, on Spark."""

from hireloom.plans.extract import Extract
from hireloom.plans.sync import Sync
from hireloom.sources.client import ApiClient
from hireloom.sources.folder import DataFolder
from hireloom.storage.warehouse import Warehouse, open_folders

__all__ = ["ApiClient", "DataFolder", "Extract", "Sync", "Warehouse", "open_folders"]
__version__ = "0.1.0"
