"""Project codes: a language plus an optional wiki-family suffix."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Project-code suffixes of the dump format and the wiki family each one names.
FAMILY_BY_SUFFIX = {
    "b": "wikibooks",
    "d": "wiktionary",
    "m": "wikimedia",
    "mw": "wikipedia mobile",
    "n": "wikinews",
    "q": "wikiquote",
    "s": "wikisource",
    "v": "wikiversity",
    "w": "mediawiki",
}
# A code without a suffix is the language's standard wiki.
NO_SUFFIX_FAMILY = "wikipedia"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def language(project: Column | str = "project_name") -> Column:
    """Text before the first ``.``, or the whole code; nothing is trimmed or case-folded."""
    return F.substring_index(_col(project), ".", 1)


def project_suffix(project: Column | str = "project_name") -> Column:
    """Everything after the first ``.``; NULL when the code has no dot."""
    p = _col(project)
    return F.when(F.instr(p, ".") > 0, F.substring(p, F.instr(p, ".") + 1, F.lit(1 << 30)))


def family(project: Column | str = "project_name") -> Column:
    """Wiki family of a code; NULL for an unknown suffix (matching is case-sensitive)."""
    p = _col(project)
    families = F.create_map(*[F.lit(x) for x in chain.from_iterable(FAMILY_BY_SUFFIX.items())])
    return F.when(p.isNull(), F.lit(None).cast("string")).when(
        F.instr(p, ".") == 0, F.lit(NO_SUFFIX_FAMILY)
    ).otherwise(F.try_element_at(families, project_suffix(p)))
