"""Reading exports and given tables, and storing job outputs as tables."""

from loanlens.sources.tables import TableStore, read_source
from loanlens.sources.csv_export import read_export

__all__ = ["TableStore", "read_export", "read_source"]
