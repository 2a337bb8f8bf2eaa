"""Text cleanup expressions shared by the cleaning jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed at either end of a value: ASCII white space, the
# no-break space and the other Unicode space separators.
_EDGE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def trim_space(col: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs and no-break spaces; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(_EDGE_SPACE))


def title_case(col: Column | str) -> Column:
    """Lower-case, then upper-case each letter that starts the value or follows a non-letter.

    ``o'bRIEN-smith jr.`` becomes ``O'Brien-Smith Jr.``; unlike plain
    ``initcap`` a letter after an apostrophe or hyphen is capitalised. A
    space is put after every non-letter so that ``initcap`` (which starts
    words after spaces) capitalises exactly those letters, and the added
    spaces are then removed. Most values hold only letters and spaces and need
    neither step. All steps are native string functions. Null stays null.
    """
    c = F.col(col) if isinstance(col, str) else col
    lowered = F.lower(c)
    capped = F.initcap(F.regexp_replace(lowered, r"(\P{L})", "$1 "))
    return F.when(lowered.rlike(r"[^\p{L} ]"), F.regexp_replace(capped, r"(\P{L}) ", "$1")).otherwise(F.initcap(lowered))


def clean_label(col: Column | str) -> Column:
    """Trim, then title-case: the rule for every categorical text column."""
    return title_case(trim_space(col))


def canonical_label(col: Column | str, spellings: dict[str, str]) -> Column:
    """Map a trimmed value case-insensitively through ``spellings``; unmapped values pass through."""
    c = trim_space(col)
    mapping = F.create_map(*[F.lit(x) for kv in spellings.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, F.lower(c)), c)
