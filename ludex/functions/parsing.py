"""Parsing of the text fields found in landed responses.

Every function takes and returns ``Column`` objects built from built-in Spark
expressions, so they compile into whole-stage code and never call Python.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Accepted release-date layouts, tried in order: "8 Feb, 2018", "Feb 8, 2018",
# and a bare year, read as 1 January. Each entry: the layout's shape with
# capture groups (``\z``: the very end, not before a final line break), and the
# group numbers of day, month and year (0: absent).
RELEASE_DATE_LAYOUTS = (
    (r"^([0-9]{1,2}) ([A-Za-z]{3}), ([0-9]{4})\z", 1, 2, 3),
    (r"^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4})\z", 2, 1, 3),
    (r"^([0-9]{4})\z", 0, 0, 1),
)

# English three-letter month names, matched without regard to case.
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun",
          "jul", "aug", "sep", "oct", "nov", "dec")


def release_date_from_text(text: Column) -> Column:
    """Date of a store release-date text, NULL when no layout matches.

    Runs of spaces are collapsed first. Impossible dates, full month names,
    quarter and month-only texts and year 0 give NULL. The date is built from
    the captured parts, so no text is ever handed to a parser that can fail.
    """
    t = F.regexp_replace(text, " +", " ")
    month_of = F.create_map(*[e for i, m in enumerate(MONTHS)
                              for e in (F.lit(m), F.lit(i + 1))])
    day = month = year = None
    for shape, d, m, y in RELEASE_DATE_LAYOUTS:
        hit = t.rlike(shape)
        d_val = F.regexp_extract(t, shape, d).cast("int") if d else F.lit(1)
        m_val = (F.try_element_at(month_of, F.lower(F.regexp_extract(t, shape, m)))
                 if m else F.lit(1))
        y_val = F.regexp_extract(t, shape, y).cast("int")
        day = F.when(hit, d_val) if day is None else day.when(hit, d_val)
        month = F.when(hit, m_val) if month is None else month.when(hit, m_val)
        year = F.when(hit, y_val) if year is None else year.when(hit, y_val)
    month_end = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    valid = (year >= 1) & month.isNotNull() & (day >= 1) & (day <= month_end)
    return F.when(valid, F.make_date(year, month, day))


_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def price_from_overview(overview_json: Column) -> Column:
    """USD price from the raw JSON text of a store ``price_overview`` block.

    A missing, empty or ``final``-less block means free (0.0). A JSON number
    ``final`` is in cents. A ``final`` that is null, text or anything else
    gives NULL. The block is read as a variant because a typed struct cannot
    tell an absent key from a null one.
    """
    v = F.try_parse_json(overview_json)
    final = F.try_variant_get(v, "$.final", "variant")
    kind = F.schema_of_variant(final)
    is_number = kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL")
    return (
        F.when(overview_json.isNull() | v.isNull() | final.isNull(), F.lit(0.0))
        .when(is_number, F.try_variant_get(final, "$", "double") / F.lit(100.0))
        .otherwise(F.lit(None).cast("double"))
    )


def owner_bounds(text: Column) -> tuple[Column, Column]:
    """(owners_min, owners_max) from an owner-range text like "20,000 .. 50,000".

    The text is split on "..", commas and spaces are removed from the first two
    parts and each is read as an integer. If either fails, both are NULL.
    """
    parts = F.split(text, r"\.\.")
    lo = F.try_element_at(parts, F.lit(1))
    hi = F.try_element_at(parts, F.lit(2))
    lo_n = F.regexp_replace(lo, "[, ]", "").try_cast("bigint")
    hi_n = F.regexp_replace(hi, "[, ]", "").try_cast("bigint")
    ok = lo_n.isNotNull() & hi_n.isNotNull()
    return F.when(ok, lo_n), F.when(ok, hi_n)


def indie_flag(categories: Column, genres: Column) -> Column:
    """True if any category or genre description equals "indie", any case."""
    empty = F.array().cast("array<string>")
    labels = F.concat(F.coalesce(categories, empty), F.coalesce(genres, empty))
    return F.exists(labels, lambda x: F.coalesce(
        F.lower(F.get_json_object(x, "$.description")) == F.lit("indie"), F.lit(False)))


def well_formed(text: Column) -> Column:
    """The text if it is one JSON value and nothing else, NULL otherwise."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == F.lit(1)
    return F.when(alone, text)


def is_json_object(text: Column) -> Column:
    """True when the text is well-formed JSON with an object at the top."""
    return F.json_object_keys(text).isNotNull()


def is_json_array(text: Column) -> Column:
    """True when the text is well-formed JSON with a list at the top."""
    return F.json_array_length(text).isNotNull()


def starts_as_array(text: Column) -> Column:
    """True when the first non-blank character is '['.

    ``from_json`` with a list schema also accepts a single object as a list of
    one; this cheap test keeps objects out without a second parse.
    """
    return text.rlike(r"^\s*\[")


def json_key_count(text: Column) -> Column:
    """Number of top-level keys of a JSON object text, NULL if not an object."""
    return F.size(F.json_object_keys(text))


def names_of(items: Column) -> Column:
    """Names of a list of ``{name: ...}`` JSON texts, in order, unnamed skipped.

    A missing list gives an empty array.
    """
    names = F.filter(F.transform(items, lambda x: F.get_json_object(x, "$.name")),
                     lambda n: n.isNotNull())
    return F.coalesce(names, F.array().cast("array<string>"))


def name_excluded(name: Column, terms) -> Column:
    """True when the lower-cased name contains any of ``terms`` as a substring."""
    lowered = F.lower(name)
    result = F.lit(False)
    for term in terms:
        result = result | lowered.contains(F.lit(term))
    return result


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC clock hour holding a timestamp."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))
