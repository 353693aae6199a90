"""Text expressions: URL parts and city-name normal forms."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_scheme(url: str | Column) -> Column:
    """The URL without 'http://' and 'https://'."""
    return F.replace(F.replace(_c(url), F.lit("http://"), F.lit("")), F.lit("https://"), F.lit(""))


def url_host(url: str | Column) -> Column:
    """Text before the first '/', then before the first '?'; a port stays."""
    bare = strip_scheme(url)
    return F.split_part(F.split_part(bare, F.lit("/"), F.lit(1)), F.lit("?"), F.lit(1))


def url_path(url: str | Column) -> Column:
    """Text after the first '/' up to the first '?'; '' without a '/'. A fragment stays."""
    bare = strip_scheme(url)
    slash = F.instr(bare, "/")
    rest = F.substring(bare, slash + 1, F.lit(1 << 30))
    return F.when(slash == 0, F.lit("")).otherwise(F.split_part(rest, F.lit("?"), F.lit(1)))


def url_parameter(url: str | Column, name: str) -> Column:
    """Value of the query parameter named exactly ``name`` (after '?' or '&'); NULL when absent or empty."""
    pattern = r"[?&]" + name.replace(".", r"\.") + r"=([^&]*)"
    value = F.regexp_extract(_c(url), pattern, 1)
    return F.when(value != "", value)


# Ship this module's helpers with the tasks that use them, so Python workers
# do not need the package installed to run the accent-stripping step.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _strip_marks(text: str | None) -> str | None:
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@pandas_udf(StringType())
def strip_accents(texts: pd.Series) -> pd.Series:
    """Unicode NFD with combining marks removed, one Arrow batch at a time."""
    return texts.map(_strip_marks, na_action="ignore")


def city_normal_form(c: str | Column) -> Column:
    """Accents removed (NFD, marks dropped), lower case, trimmed, inner space runs made one.

    Mis-decoded text is not repaired; it is just another spelling.
    """
    return F.regexp_replace(F.trim(F.lower(strip_accents(_c(c)))), " +", " ")


EARTH_RADIUS_MILES = 3961
KM_PER_MILE = 1.60934


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat, dlng = F.radians(lat2 - lat1), F.radians(lng2 - lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(a)) * KM_PER_MILE
