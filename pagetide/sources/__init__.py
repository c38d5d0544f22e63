"""Reading tables and dump files, and writing catalog tables."""

from pagetide.sources.dumps import (
    add_file_time,
    add_time_columns,
    dump_rows,
    invalid_dump_paths,
    parse_dump_lines,
    read_landing_lines,
    require_valid_names,
    scan_day,
    scan_day_files,
    scan_delimited,
)
from pagetide.sources.index import extract_links, index_links
from pagetide.sources.tables import (
    FactTable,
    create_or_append,
    create_table_as,
    ensure_database,
    insert_append,
    read_dump_index,
    read_dump_lines,
    read_pageviews,
    read_table,
    scan_sql_cached,
    scan_table,
)

__all__ = [
    "FactTable",
    "add_file_time",
    "add_time_columns",
    "create_table_as",
    "insert_append",
    "scan_day_files",
    "scan_delimited",
    "scan_sql_cached",
    "scan_table",
    "create_or_append",
    "dump_rows",
    "ensure_database",
    "extract_links",
    "index_links",
    "invalid_dump_paths",
    "parse_dump_lines",
    "read_dump_index",
    "read_dump_lines",
    "read_landing_lines",
    "read_pageviews",
    "read_table",
    "require_valid_names",
    "scan_day",
]
