"""Text column expressions: query normalisation, name cleaning, labels.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.strip() white space: ASCII blanks, the information separators
# 0x1c-0x1f, and every Unicode space (NBSP, ideographic space, ...).
_PY_SPACE = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

# Role markers removed from committee member names, in removal order.
ROLE_MARKERS = ["(ex officio)", "(Chair)", "ex officio)", "(Chair"]

# The three feature categories a reviewer can pick from, in menu order.
CATEGORIES = ["well suited for categorical", "could be categorical",
              "too many for categorical"]

DEFAULT_QUERY_TIME = "2022-10-10"

_ISO_TIME = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?\z"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_search_query(col) -> Column:
    """Normalise a raw search-API URL so result pages of one search compare equal.

    Removes ``%22`` and ``"``, turns upper-case ``%3A`` into ``:`` and cuts at
    the first ``&page``.  Nothing else is decoded, and ``%3a`` is kept.
    """
    c = _c(col)
    c = F.replace(c, F.lit("%22"), F.lit(""))
    c = F.replace(c, F.lit('"'), F.lit(""))
    c = F.replace(c, F.lit("%3A"), F.lit(":"))
    return F.substring_index(c, "&page", 1)


def parse_query_time(col, default: str = DEFAULT_QUERY_TIME) -> Column:
    """Logged query time as ``timestamp_ntz``.

    A missing time takes ``default``; ISO dates with an optional ``HH:MM:SS``
    part (space or ``T``, optional fraction) parse, anything else is null.
    """
    text = F.coalesce(_c(col), F.lit(default))
    return F.when(text.rlike(_ISO_TIME), text.try_cast("timestamp_ntz"))


def py_strip(col) -> Column:
    """Strip leading and trailing white space as Python's ``str.strip`` does."""
    return F.regexp_replace(_c(col), f"^{_PY_SPACE}+|{_PY_SPACE}+\\z", "")


def strip_role_markers(col) -> Column:
    """Strip a member name, then delete the chair and ex-officio markers.

    White space left behind by a deletion is kept on purpose.
    """
    c = py_strip(col)
    for marker in ROLE_MARKERS:
        c = F.replace(c, F.lit(marker), F.lit(""))
    return c


def site_origin(url_col) -> Column:
    """Scheme and host of a URL: everything before the first '/' after '://'."""
    return F.regexp_extract(_c(url_col), r"^(.*?://[^/]*)", 1)


def absolute_url(url_col, href_col) -> Column:
    """Site origin of the page followed directly by the link as written."""
    return F.concat(site_origin(url_col), _c(href_col))


def none_to_null(col) -> Column:
    """The literal string 'None' becomes null; every other value is kept."""
    return F.nullif(_c(col), F.lit("None"))


def nan_to_null(col) -> Column:
    c = _c(col)
    return F.when(~F.isnan(c), c)


def is_blank(col) -> Column:
    """True for cells that are exactly '' or exactly one space."""
    return _c(col).isin("", " ")


def blank_to_null(col) -> Column:
    c = _c(col)
    return F.when(~is_blank(c) | c.isNull(), c)


def list_to_label(arr_col) -> Column:
    """One value stays bare; several become "'a', 'b'"; none becomes ''."""
    a = _c(arr_col)
    quoted = F.array_join(F.transform(a, lambda x: F.concat(F.lit("'"), x, F.lit("'"))), ", ")
    return (F.when(F.size(a) == 0, F.lit(""))
            .when(F.size(a) == 1, F.element_at(a, 1))
            .otherwise(quoted))


def settle_label(label_col) -> Column:
    """Reduce a multi-language label: 'fr' wins, then 'en', and 'xh' means 'en'."""
    lab = _c(label_col)
    return (F.when(~lab.contains(","), lab)
            .when(lab.contains("fr"), F.lit("fr"))
            .when(lab.contains("en"), F.lit("en"))
            .when(lab.contains("xh"), F.lit("en"))
            .otherwise(lab))


def choice_to_category(col, categories=CATEGORIES) -> Column:
    """Menu answer '1', '2' or '3' picks that category; anything else is null."""
    c = _c(col)
    choices = [str(i + 1) for i in range(len(categories))]
    mapping = F.create_map(*[x for i, cat in enumerate(categories)
                             for x in (F.lit(choices[i]), F.lit(cat))])
    return F.when(c.isin(*choices), mapping[c])


def differs(a, b) -> Column:
    """Inequality where a null on either side (or both) counts as different."""
    return F.coalesce(_c(a) != _c(b), F.lit(True))
