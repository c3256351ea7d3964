"""File formats and stages that loads can reference by name."""

from dataclasses import asdict

from tillhouse.sources.records import STANDARD_CSV, CsvFormat
from tillhouse.sources.stage import Stage
from tillhouse.warehouse.catalog import OBJECT_DEPTH, Entry, Kind, checked_name
from tillhouse.warehouse.core import Warehouse


def create_file_format(
    warehouse: Warehouse,
    name: str,
    file_format: CsvFormat = STANDARD_CSV,
    replace: bool = False,
) -> None:
    """Register CSV settings as a named file format that stages can share."""
    name = checked_name(name, OBJECT_DEPTH)
    warehouse.register(
        name, {name: Entry(Kind.FILE_FORMAT, settings=asdict(file_format))}, replace
    )


def create_stage(
    warehouse: Warehouse,
    name: str,
    url: str,
    file_format: str | CsvFormat = STANDARD_CSV,
    *,
    escaped_names: bool = False,
    replace: bool = False,
) -> Stage:
    """Register a folder as a named stage, copying the settings of an inline or named file format.

    The warehouse owns only the catalog entry: replacing or dropping a stage never touches its files.
    """
    name = checked_name(name, OBJECT_DEPTH)
    if isinstance(file_format, str):
        file_format = CsvFormat(
            **warehouse.catalog.entry(file_format, Kind.FILE_FORMAT).settings
        )
    stage = Stage(warehouse.spark, url, file_format, escaped_names=escaped_names)
    settings = {
        "url": stage.files.root,
        "format": asdict(file_format),
        "escaped": escaped_names,
    }
    warehouse.register(name, {name: Entry(Kind.STAGE, settings=settings)}, replace)
    return stage


def open_stage(warehouse: Warehouse, location: str) -> Stage:
    """Resolve ``@name``, ``@name/folder`` or a URL to a stage. URLs use the standard CSV format."""
    if not location.startswith("@"):
        return Stage(warehouse.spark, location)
    name, _, folder = location[1:].partition("/")
    settings = warehouse.catalog.entry(name, Kind.STAGE).settings
    file_format = CsvFormat(**settings["format"])
    stage = Stage(
        warehouse.spark, settings["url"], file_format, escaped_names=settings["escaped"]
    )
    return stage.under(folder)
