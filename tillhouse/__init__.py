"""Point-of-sale ELT on Spark: staged CSV loads, layered views, table history and reports."""

from tillhouse.schemas import Field
from tillhouse.session import build_session
from tillhouse.sources.records import CsvFormat
from tillhouse.sources.stage import Stage
from tillhouse.warehouse.core import Warehouse

__all__ = ["CsvFormat", "Field", "Stage", "Warehouse", "build_session"]
__version__ = "0.3.0"
