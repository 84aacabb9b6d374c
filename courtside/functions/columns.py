"""Parsing and normalising expressions for raw league text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PREFIX = r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})"
DURATION_PATTERN = r"^([0-9]+):([0-9]+)$"
PLAIN_DECIMAL_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"




def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season_start(season_id: str | Column = "season_id",
                 season: str | Column = "season") -> Column:
    """Start year of a game's season.

    The last four digits of ``season_id`` (type digit times 10,000 plus the
    start year) when it has five or more digits; otherwise the first run of
    four digits in the ``season`` text (``2019`` or ``2019-20``); else NULL.
    """
    sid = _col(season_id).cast("string")
    from_id = F.when(sid.rlike(r"^[0-9]{5,}$"), F.substring(sid, -4, 4))
    from_text = F.regexp_substr(_col(season), F.lit("[0-9]{4}"))
    return F.coalesce(from_id, from_text).cast("int")


def _leading_date_text(c: Column) -> Column:
    return F.nullif(F.regexp_extract(c, ISO_DATE_PREFIX, 1), F.lit(""))


def game_date(primary: str | Column = "game_date",
              fallback: str | Column = "game_date_est") -> Column:
    """One calendar date from two date texts.

    The leading ``YYYY-MM-DD`` of the primary text (after leading white
    space), else that of the fallback; NULL when neither has one or the date
    does not exist in the calendar. Empty text counts as missing.
    """
    text = F.coalesce(_leading_date_text(_col(primary)),
                      _leading_date_text(_col(fallback)))
    return F.try_to_date(text, "yyyy-MM-dd")


def duration_seconds(c: str | Column = "game_time") -> Column:
    """``M:S`` text as whole seconds, ``M * 60 + S``.

    Neither part is bounded (``1:60`` is 120 and ``208:71`` is 12551); empty,
    NULL or any other text gives NULL.
    """
    text = _col(c)
    minutes = F.regexp_extract(text, DURATION_PATTERN, 1).try_cast("bigint")
    seconds = F.regexp_extract(text, DURATION_PATTERN, 2).try_cast("bigint")
    return F.when(text.rlike(DURATION_PATTERN), minutes * 60 + seconds)


def result_code(c: str | Column) -> Column:
    """A game result (``W`` / ``L``) trimmed and upper-cased; NULL stays NULL."""
    return F.upper(F.trim(_col(c)))


def name_key(c: str | Column) -> Column:
    """Join key for person names across tables without shared ids.

    Lower-cased first, then every character other than ``a-z`` and ``0-9``
    removed, so case, spaces, dots and hyphens do not matter. Accented
    letters are dropped, not folded. NULL gives the empty key, which callers
    must never join on.
    """
    return F.regexp_replace(F.lower(F.coalesce(_col(c), F.lit(""))),
                            "[^a-z0-9]", "")


def numeric_text(c: str | Column, precision: int = 22, scale: int = 4) -> Column:
    """Free text to a decimal: keep digits, ``.`` and ``-`` only.

    Text that is then empty or not a plain decimal number (``6-7``) gives
    NULL, as does NULL.
    """
    kept = F.regexp_replace(_col(c).cast("string"), r"[^0-9.\-]", "")
    return F.when(kept.rlike(PLAIN_DECIMAL_PATTERN),
                  kept.try_cast(f"decimal({precision},{scale})"))


def season_slug(start_year: str | Column) -> Column:
    """Contract-season slug of a start year: 1999 gives ``1999-00``."""
    y = _col(start_year).cast("int")
    nxt = F.lpad(((y + 1) % 100).cast("string"), 2, "0")
    return F.concat(y.cast("string"), F.lit("-"), nxt)


def strip_name_comma(c: str | Column) -> Column:
    """``Last, First`` becomes ``Last First``.

    Only text of the form ``A, B`` with no comma in ``A`` and non-empty ``B``
    changes; everything else, NULL included, is kept.
    """
    return F.regexp_replace(_col(c), r"^([^,]*), (.+)$", "$1 $2")
