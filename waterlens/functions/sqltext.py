"""Text fragments for the DuckDB reference SQL that the tests compare jobs against.

They restate the shared rules (code normalisation, UTC parsing, arrival-order
dedup) in plain SQL, independently of the Spark expressions.
"""

from __future__ import annotations


def norm(code: str) -> str:
    """Normalised station code: outer whitespace removed, upper-cased, NULL under three characters."""
    t = f"upper(regexp_replace({code}, '^\\s+|\\s+$', '', 'g'))"
    return f"(CASE WHEN length({t}) >= 3 THEN {t} END)"


def trim_ws(value: str) -> str:
    return f"regexp_replace({value}, '^\\s+|\\s+$', '', 'g')"


def utc(text: str) -> str:
    """ISO text to a UTC timestamp (offsets converted, a bare date is midnight)."""
    return (f"(CASE WHEN regexp_full_match(trim({text}), "
            f"'\\d{{4}}-\\d{{2}}-\\d{{2}}([T ]\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d{{1,9}})?)?)?(Z|[+-]\\d{{2}}:?\\d{{2}})?') "
            f"THEN CAST(TRY_CAST(trim({text}) AS TIMESTAMPTZ) AS TIMESTAMP) END)")


def as_date(text: str) -> str:
    return (f"(CASE WHEN regexp_full_match(substr(trim({text}), 1, 10), '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
            f"THEN TRY_CAST(substr(trim({text}), 1, 10) AS DATE) END)")


def date_and_clock(date_text: str, clock_text: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({date_text}), '\\d{{4}}-\\d{{2}}-\\d{{2}}') AND "
            f"regexp_full_match(coalesce(trim({clock_text}), '00:00:00'), '\\d{{2}}:\\d{{2}}(:\\d{{2}})?') "
            f"THEN TRY_CAST(trim({date_text}) || ' ' || coalesce(trim({clock_text}), '00:00:00') AS TIMESTAMP) END)")


def first_in_landing(table: str, code: str, date_key: str, required: str, endpoint: str = "'-'",
                     extra: str = "") -> str:
    """Rows carrying the required fields, first per raw code and day inside each landing."""
    return (f"(SELECT * FROM {table} WHERE {required} "
            f"QUALIFY row_number() OVER (PARTITION BY landed_day, {endpoint}, {code}, {extra} {date_key} "
            f"ORDER BY page, pos) = 1)")
