"""Collection id expressions.

A collection id is ``short_name + "___" + version`` with every ``.`` of the version turned
into ``_`` (``OCNSST_L2_0000042___6_1``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gapwatch.constants import ID_SEPARATOR, REPORT_SUFFIX


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sanitize_dots(text: Column | str) -> Column:
    """Every ``.`` turned into ``_``."""
    return F.translate(_c(text), ".", "_")


def collection_id_from_parts(short_name: Column | str, version: Column | str) -> Column:
    """``short_name + "___" + version`` with the version's dots turned into underscores.

    Null when either part is null.
    """
    return F.concat(_c(short_name), F.lit(ID_SEPARATOR), sanitize_dots(version))


_SPLIT = r"^(.*)___(.*)$"


def split_collection_id(collection_id: Column | str) -> tuple[Column, Column, Column]:
    """(valid, short_name, version): split at the rightmost ``___``; ``_`` in the version
    becomes ``.``.  Invalid ids (no separator) give nulls for both parts."""
    cid = _c(collection_id)
    valid = F.coalesce(F.instr(cid, ID_SEPARATOR) > 0, F.lit(False))
    short = F.when(valid, F.regexp_extract(cid, _SPLIT, 1))
    version = F.when(valid, F.translate(F.regexp_extract(cid, _SPLIT, 2), "_", "."))
    return valid, short, version


def report_name(short_name: Column | str, version: Column | str) -> Column:
    """``{short_name}_{version with . as _}_filtered_time_gaps.csv``."""
    return F.concat(_c(short_name), F.lit("_"), sanitize_dots(version), F.lit(REPORT_SUFFIX))
