"""Column parsers that turn the scraper's text into typed values.

Every function maps Columns to a Column built from Spark built-ins, so the
whole cleaning chain stays inside whole-stage code generation. All of them
behave the same with ANSI mode on or off: casts go through ``try_cast`` and
regular expressions gate what may be cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelflake import settings

# A plain decimal number: digits with an optional fraction, or a bare fraction.
_DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def derive_scrape_date(stamp: Column | str) -> Column:
    """Calendar date of a run stamp read strictly as ``yyyy-MM-dd HH:mm:ss``.

    Other layouts (``dd-MM-yyyy``, unpadded fields, trailing text) give NULL.
    """
    return F.to_date(F.try_to_timestamp(_col(stamp), F.lit(settings.RUN_STAMP_FORMAT)))


def utc_wall_clock(ts: Column | str) -> Column:
    """A timestamp shifted so that rendering it in the session's zone shows
    its UTC wall-clock time (a no-op in a UTC session)."""
    return F.to_utc_timestamp(_col(ts), F.current_timezone())


def utc_instant(stamp: Column | str) -> Column:
    """The instant of a ``yyyy-MM-dd HH:mm:ss`` UTC run stamp, whatever the
    session's zone; text in any other layout gives NULL."""
    return F.try_to_timestamp(F.concat(_col(stamp), F.lit(" +00:00")), F.lit(settings.RUN_STAMP_FORMAT + " XXX"))


def format_run_time(ts: Column | str, fmt: str) -> Column:
    """Render a run time in UTC as a row stamp, file stem or mark date."""
    return F.date_format(utc_wall_clock(ts), fmt)


def parse_star_map(text: Column | str) -> Column:
    """Parse a histogram such as ``{5: '61%', 4: '20%'}`` into a string map.

    Keys may be bare integers or quoted; values are single-quoted strings.
    NULL or malformed text, also text around the braces, gives an empty map.
    """
    whole = F.when(_col(text).rlike(r"^\s*\{[^{}]*\}\s*$"), _col(text))
    parsed = F.from_json(
        whole,
        "map<string,string>",
        {"allowUnquotedFieldNames": "true", "allowSingleQuotes": "true", "mode": "PERMISSIVE"},
    )
    return F.coalesce(parsed, F.create_map().cast("map<string,string>"))


def star_value(star_map: Column, star: int) -> Column:
    """Raw text of one star's share; NULL when the key is absent."""
    return F.try_element_at(star_map, F.lit(str(star)))


def standardize_null(text: Column | str) -> Column:
    """The exact text ``null`` becomes NULL; anything else is kept as is."""
    return F.nullif(_col(text), F.lit("null"))


def parse_review_count(text: Column | str) -> Column:
    """Review count: commas removed, a decimal truncated to int, NULL gives 0.

    Text that is not a number after removing commas (``(1.2K)``) gives NULL.
    """
    c = _col(text)
    stripped = F.translate(c, ",", "")
    as_double = F.when(stripped.rlike(_DECIMAL), stripped.try_cast("double"))
    return F.when(c.isNull(), F.lit(0)).otherwise(_truncate_to_int(as_double))


def _truncate_to_int(x: Column) -> Column:
    """Truncate a double toward zero into an int; out of range gives NULL."""
    return F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)).try_cast("int")


def parse_sales_count(text: Column | str) -> Column:
    """Monthly sales by the production rule.

    NULL gives 0. Digits, with or without a dot and more digits, directly
    followed by capital ``K`` give the whole part of that number times 1000
    (``2.5K+`` gives 2000, but ``2.K`` gives 2). Otherwise the first
    run of digits (``1,000+`` gives 1); no digit gives NULL.
    """
    c = _col(text)
    k_number = F.regexp_extract(c, r"(\d+(?:\.\d+)?)K", 1)
    digits = F.regexp_extract(c, r"([0-9]+)", 1)
    thousands = (F.floor(k_number.try_cast("double")) * F.lit(1000)).try_cast("int")
    plain = F.when(digits != "", digits.try_cast("int"))
    return F.when(c.isNull(), F.lit(0)).when(k_number != "", thousands).otherwise(plain)


def parse_sales_count_exact(text: Column | str) -> Column:
    """Monthly sales by the prototype rule, which keeps fractions.

    The lower-cased text must start with a number, optionally followed by
    ``k``: ``2.5K+`` gives 2500, ``3k+`` gives 3000. NULL or no leading number
    gives 0.
    """
    low = F.lower(_col(text))
    pattern = r"^([0-9]+(\.[0-9]+)?)(k?)"
    number = F.regexp_extract(low, pattern, 1)
    has_k = F.regexp_extract(low, pattern, 3) == "k"
    value = number.try_cast("double") * F.when(has_k, F.lit(1000.0)).otherwise(F.lit(1.0))
    return F.coalesce(F.when(number != "", _truncate_to_int(value)), F.lit(0))


def parse_rating(text: Column | str, reviews: Column | str) -> Column:
    """Rating rounded half up to one decimal; NULL text with 0 reviews gives 0.0.

    The first decimal number in the text is used; no number gives NULL.
    Rounding is done on the decimal text so ``4.25`` gives 4.3 exactly.
    """
    t = _col(text)
    number = F.regexp_extract(t, r"([0-9]+(\.[0-9]+)?)", 1)
    rounded = F.round(number.try_cast("decimal(38,10)"), 1).cast("double")
    return F.when(t.isNull() & (_col(reviews) == 0), F.lit(0.0)).otherwise(F.when(number != "", rounded))


def parse_money(text: Column | str) -> Column:
    """Keep only digits and dots, then read a number; empty or invalid gives NULL."""
    kept = F.regexp_replace(_col(text), r"[^0-9.]", "")
    return F.when(kept.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"), kept.try_cast("double"))


def parse_star_percent(value: Column | str, reviews: Column | str) -> Column:
    """A star share on a 0 to 100 scale; NULL with 0 reviews gives 0."""
    v = _col(value)
    stripped = F.translate(v, "%", "")
    number = F.when(stripped.rlike(_DECIMAL), stripped.try_cast("double"))
    return F.when(v.isNull() & (_col(reviews) == 0), F.lit(0.0)).otherwise(number)


def short_name(title: Column | str, tokens: int = 5) -> Column:
    """First ``tokens`` tokens of a title split on single spaces.

    Empty tokens from repeated spaces count, so ``a  b c d e f`` keeps
    ``a  b c d``. Shorter titles are returned unchanged.
    """
    return F.substring_index(_col(title), " ", tokens)


def discount_amount(mrp: Column | str, price: Column | str) -> Column:
    """List price minus selling price; negative when the list price is lower."""
    return _col(mrp) - _col(price)


def discount_ratio(mrp: Column | str, price: Column | str) -> Column:
    """Discount as a fraction of the list price; NULL for a zero list price."""
    return F.try_divide(_col(mrp) - _col(price), _col(mrp))


def repair_rupee(text: Column | str) -> Column:
    """Replace the mis-decoded rupee sign with the real one."""
    return F.replace(_col(text), F.lit(settings.MISDECODED_RUPEE), F.lit(settings.RUPEE))


def valid_text(text: Column | str) -> Column:
    """Text with any invalid UTF-8 bytes replaced; valid text is unchanged."""
    return F.make_valid_utf8(_col(text))
