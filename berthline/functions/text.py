"""Text cleaning: keys, whitespace, line breaks, safe names, URLs, charsets."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "col_of", "strip_spaces", "clean_key", "trim_or_null", "normalize_whitespace", "flatten_newlines",
    "safe_name", "resolve_url", "decode_text",
]


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Every Unicode space separator (category Zs: the space, no-break spaces,
# the en/em spaces and the like), taken from the Unicode database.
SPACE_SEPARATORS = "".join(ch for ch in map(chr, range(0x3001)) if unicodedata.category(ch) == "Zs")


def strip_spaces(c) -> Column:
    """Remove leading and trailing space separators, unlike plain ``trim``,
    which only removes the ASCII space. A character-set trim, not a regex."""
    return F.trim(col_of(c), F.lit(SPACE_SEPARATORS))


def trim_or_null(c, upper: bool = False) -> Column:
    """Trim surrounding spaces; an empty result becomes null; optionally upper-case."""
    c = strip_spaces(c)
    if upper:
        c = F.upper(c)
    return F.nullif(c, F.lit(""))


def clean_key(c) -> Column:
    """A dimension key as reports group it: trimmed, upper-cased, empty as null."""
    return trim_or_null(c, upper=True)


def normalize_whitespace(c) -> Column:
    """Collapse every run of Unicode white space (no-break spaces and line
    breaks included) to one space and trim; null becomes empty."""
    return F.trim(F.regexp_replace(F.coalesce(col_of(c), F.lit("")), r"(?U)\s+", " "))


def flatten_newlines(c) -> Column:
    """Replace each line break (CR LF, LF or CR) with ' / '; null becomes empty."""
    return F.regexp_replace(F.coalesce(col_of(c), F.lit("")), r"\r\n|\n|\r", " / ")


def safe_name(c) -> Column:
    """Keep Unicode letters, digits, space, hyphen and underscore, then trim."""
    return F.trim(F.regexp_replace(col_of(c), r"[^\p{L}\p{N} _-]", ""))


def _remove_dot_segments(target: Column) -> Column:
    """RFC 3986 section 5.2.4 for a path that starts with a slash, with its
    query and fragment: each ``..`` drops the segment before it."""
    path, rest = F.regexp_extract(target, r"^([^?#]*)", 1), F.regexp_extract(target, r"^[^?#]*(.*)$", 1)
    segments = F.split(F.substring(path, 2, 2 ** 31 - 1), "/", -1)
    kept = F.aggregate(
        segments, F.array().cast("array<string>"),
        lambda done, s: F.when(s == ".", done)
        .when(s == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))))
        .otherwise(F.concat(done, F.array(s))))
    folder = F.when(F.element_at(segments, -1).isin(".", ".."), F.array(F.lit(""))).otherwise(
        F.array().cast("array<string>"))
    return F.concat(F.lit("/"), F.array_join(F.concat(kept, folder), "/"), rest)


def resolve_url(base, href) -> Column:
    """Resolve ``href`` against the absolute URL ``base`` (RFC 3986 forms:
    absolute, network-path ``//``, absolute-path ``/``, query, fragment and
    relative paths with dot segments)."""
    base, href = col_of(base), strip_spaces(href)
    scheme = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.-]*):", 1)
    origin = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1)
    base_path = F.regexp_extract(base, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    base_no_query = F.regexp_extract(base, r"^([^?#]*)", 1)
    base_no_frag = F.regexp_extract(base, r"^([^#]*)", 1)
    directory = F.regexp_extract(F.when(base_path == "", F.lit("/")).otherwise(base_path), r"^(.*/)", 1)
    return (
        F.when(href.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), href)
        .when(href.startswith("//"), F.concat(scheme, F.lit(":"), href))
        .when(href.startswith("/"), F.concat(origin, _remove_dot_segments(href)))
        .when(href == "", base_no_frag)
        .when(href.startswith("?"), F.concat(base_no_query, href))
        .when(href.startswith("#"), F.concat(base_no_frag, href))
        .otherwise(F.concat(origin, _remove_dot_segments(F.concat(directory, href))))
    )


def _cp1252_high_chars() -> tuple[str, str]:
    # Characters that windows-1252 assigns to bytes 0x80-0x9F, taken from
    # Python's own codec; bytes it leaves undefined keep their Latin-1 value.
    source, target = [], []
    for b in range(0x80, 0xA0):
        try:
            ch = bytes([b]).decode("cp1252")
        except UnicodeDecodeError:
            ch = chr(b)
        source.append(chr(b))
        target.append(ch)
    return "".join(source), "".join(target)


_C1, _CP1252 = _cp1252_high_chars()


def decode_text(body, charset) -> Column:
    """Decode bytes by a per-row charset name: UTF-8, windows-1252 (decoded as
    Latin-1, then its 0x80-0x9F block remapped) or Latin-1 otherwise."""
    body, cs = col_of(body), F.lower(F.trim(col_of(charset)))
    latin1 = F.decode(body, "ISO-8859-1")
    return (
        F.when(cs.isin("utf-8", "utf8"), F.decode(body, "UTF-8"))
        .when(cs.isin("windows-1252", "cp1252"), F.translate(latin1, _C1, _CP1252))
        .otherwise(latin1)
    )
