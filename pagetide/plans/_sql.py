"""DuckDB SQL fragments shared by the SQL statements of the jobs.

Each statement says what its job returns in plain SQL over views
named ``pageviews``, ``dump_lines`` and ``dump_index``; the tests compare the
Spark jobs with them.
"""


def hour_ts(y: str = "year", m: str = "month", d: str = "day", h: str = "hour") -> str:
    """The hour of four decimal strings, NULL unless they form a real date and hour 0-23."""
    digits = " AND ".join(f"regexp_full_match({c}, '[0-9]+')" for c in (y, m, d, h))
    fmt = ", ".join(f"TRY_CAST({c} AS BIGINT)" for c in (y, m, d, h))
    return (
        f"(CASE WHEN {digits} THEN "
        f"try_strptime(printf('%04d-%02d-%02d %02d', {fmt}), '%Y-%m-%d %H') END)"
    )


DUMP_NAME = r"^pageviews-(\d{4})(\d{2})(\d{2})-(\d{2})\d{4}(\.gz)?$"
HOUR_STEM = r"^pageviews-(\d{4})(\d{2})(\d{2})-(\d{2})0000$"


def strict_long(field: str) -> str:
    return f"(CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN TRY_CAST({field} AS BIGINT) END)"


def name_part(name: str, i: int, pattern: str = DUMP_NAME) -> str:
    return f"(CASE WHEN regexp_matches({name}, '{pattern}') THEN regexp_extract({name}, '{pattern}', {i}) END)"


BASE_NAME = "regexp_extract(path, '[^/]*$')"
STEM = rf"regexp_replace({BASE_NAME}, '\.gz$', '')"
FILE_TS = hour_ts(*(name_part(STEM, i, HOUR_STEM) for i in range(1, 5)))

# Non-empty lines of all files with their split fields.
SPLIT_LINES = f"""
  SELECT path, line_no, modified, line, text, string_split(text, ' ') AS f, {BASE_NAME} AS file_name
  FROM (SELECT *, regexp_replace(line, '\\r$', '') AS text FROM dump_lines)
  WHERE text <> ''"""

FIELDS = f"""NULLIF(f[1], '') AS project_name, NULLIF(f[2], '') AS page_name,
  {strict_long("NULLIF(f[3], '')")} AS n_views, {strict_long("NULLIF(f[4], '')")} AS n_bytes"""

TIME_FROM_NAME = ", ".join(
    f"{name_part('file_name', i)} AS {p}" for i, p in enumerate(["year", "month", "day", "hour"], 1)
)

# Fact rows of the .gz files of dump_lines.
DUMP_ROWS = f"""
  SELECT {FIELDS}, {TIME_FROM_NAME}
  FROM ({SPLIT_LINES}) WHERE path LIKE '%.gz'"""

# Problem of a line: NULL when well formed.
LINE_PROBLEM = f"""(CASE WHEN len(f) <> 4 THEN 'field_count'
  WHEN f[1] = '' THEN 'empty_project' WHEN f[2] = '' THEN 'empty_page'
  WHEN {strict_long('f[3]')} IS NULL THEN 'bad_views'
  WHEN {strict_long('f[4]')} IS NULL THEN 'bad_bytes' END)"""

POINTS = f"SELECT *, {hour_ts()} AS ts FROM pageviews"
VALID_POINTS = f"SELECT * FROM ({POINTS}) WHERE ts IS NOT NULL AND n_views IS NOT NULL"

LINK = r'<a\s[^>]*?href="([^"]*)"'
LINKS = f"SELECT url, unnest(regexp_extract_all(html, '{LINK}', 1)) AS href FROM dump_index"

FAMILY = """(CASE WHEN project_name IS NULL THEN NULL
  WHEN strpos(project_name, '.') = 0 THEN 'wikipedia'
  ELSE CASE substr(project_name, strpos(project_name, '.') + 1)
    WHEN 'b' THEN 'wikibooks' WHEN 'd' THEN 'wiktionary' WHEN 'm' THEN 'wikimedia'
    WHEN 'mw' THEN 'wikipedia mobile' WHEN 'n' THEN 'wikinews' WHEN 'q' THEN 'wikiquote'
    WHEN 's' THEN 'wikisource' WHEN 'v' THEN 'wikiversity' WHEN 'w' THEN 'mediawiki' END END)"""
LANGUAGE = "split_part(project_name, '.', 1)"


def fences(points: str, keys: str = "page_name", value: str = "n_views", k: float = 1.5) -> str:
    """Per key: q1, q3 (interpolated) and Tukey's fences over ``points``."""
    return f"""
  SELECT {keys}, q1, q3, q3 - q1 AS iqr, q1 - {k} * (q3 - q1) AS lo, q3 + {k} * (q3 - q1) AS hi
  FROM (SELECT {keys}, quantile_cont({value}, 0.25) AS q1, quantile_cont({value}, 0.75) AS q3
        FROM ({points}) GROUP BY {keys})"""


def outliers(points: str, keys: list[str], value: str = "n_views", k: float = 1.5) -> str:
    """Points of ``points`` strictly outside their key's fences, with lo and hi."""
    on = " AND ".join(f"p.{c} IS NOT DISTINCT FROM f.{c}" for c in keys)
    return f"""
  SELECT p.*, f.lo, f.hi FROM ({points}) p JOIN ({fences(points, ', '.join(keys), value, k)}) f ON {on}
  WHERE p.{value} < f.lo OR p.{value} > f.hi"""
