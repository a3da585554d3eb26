"""Sources and sinks: declared-schema readers, canonical cleaning, stores and exports."""

from .clean import clean_checkins, clean_tasks, load_roster
from .tables import Tables, read_raw, table_path

__all__ = ["clean_checkins", "clean_tasks", "load_roster", "Tables", "read_raw", "table_path"]
