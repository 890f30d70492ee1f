"""Column expressions for parsing and canonicalizing URLs."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    translate,
    when,
)

# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[^=]*|fbclid|gclid|msclkid|ref)(=|$)"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def host(url: Column | str) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z. Empty if absent."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def path(url: Column | str) -> Column:
    """Extract the text after the ``host`` up to ``?`` or ``#``. Empty if absent."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, user info, default port, ``www.``, fragment, tracking parameters and repeated or trailing
    slashes, and sorts the remaining query parameters.
    """
    normalized_host = regexp_replace(host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    normalized_path = regexp_replace(path(url), r"/\.?(?=/|$)", "")
    params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN),
    )
    query = nullif(array_join(sort_array(params), "&"), lit(""))
    return when(
        host(url) != "", concat_ws("?", concat(normalized_host, normalized_path), query)
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)
