"""Column expressions shared by the operators: time, file names, dump lines, project codes."""

from pagetide.functions.lines import dump_fields, line_problem, strict_long, strip_cr
from pagetide.functions.names import (
    DUMP_NAME_PATTERN,
    HOUR_STEM_PATTERN,
    base_name,
    file_time_parts,
    file_timestamp,
    stem,
)
from pagetide.functions.projects import family, language, project_suffix
from pagetide.functions.time import hour_timestamp, row_timestamp

__all__ = [
    "DUMP_NAME_PATTERN",
    "HOUR_STEM_PATTERN",
    "base_name",
    "dump_fields",
    "family",
    "file_time_parts",
    "file_timestamp",
    "hour_timestamp",
    "language",
    "line_problem",
    "project_suffix",
    "row_timestamp",
    "stem",
    "strict_long",
    "strip_cr",
]
