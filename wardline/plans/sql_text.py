"""Builders of DuckDB SQL text for the check statements kept beside each job.

They spell the cleaning rules as SQL expressions so that each job's
check statement can be composed from the same pieces.
"""

from __future__ import annotations


def trim(col: str) -> str:
    """Strip leading and trailing white space, including no-break spaces."""
    return rf"regexp_replace({col}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"


def title(col: str) -> str:
    """Upper-case each letter that starts the value or follows a non-letter; lower-case the rest."""
    runs = rf"regexp_extract_all(lower({col}), '(\pL+|\PL+)')"
    return (
        f"CASE WHEN {col} IS NULL THEN NULL ELSE "
        f"array_to_string(list_transform({runs}, lambda r: upper(r[1]) || r[2:]), '') END"
    )


def label(col: str) -> str:
    return title(trim(col))


def strict_date(col: str) -> str:
    t = trim(col)
    return rf"CASE WHEN regexp_full_match({t}, '\d{{4}}-\d{{2}}-\d{{2}}') THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END"


def strict_datetime(col: str) -> str:
    t = trim(col)
    pattern = r"\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    return f"CASE WHEN regexp_full_match({t}, '{pattern}') THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') END"


def rounded_ratio(num: str, den: str, scale: int, precision: int) -> str:
    """``num / den`` of integers, rounded half away from zero to ``scale`` places, as a decimal."""
    n = f"CAST(({num}) AS HUGEINT) * {10**scale}"
    d = f"CAST(({den}) AS HUGEINT)"
    q = f"sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    unit = f"CAST('{1 / 10**scale:.{scale}f}' AS DECIMAL(18,{scale}))" if scale else "1"
    return f"CAST(CASE WHEN ({den}) = 0 THEN NULL ELSE CAST({q} AS DECIMAL(38,0)) * {unit} END AS DECIMAL({precision},{scale}))"


def half_even(expr: str, places: int) -> str:
    """Round a double to ``places`` decimals, ties to even on the scaled value."""
    f = 10**places
    return f"(round_even(({expr}) * {f}, 0) / {f} + 0.0)"


def cents(col: str) -> str:
    return f"CAST(round(({col}) * 100) AS HUGEINT)"
