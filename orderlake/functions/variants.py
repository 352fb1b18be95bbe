"""Reading JSON values held as ``VARIANT``.

Parsing bronze bodies to variants (``try_parse_json``) keeps the difference
between an absent key (``try_variant_get`` gives SQL NULL) and an explicit
JSON null (a variant null), which ``from_json`` would lose. Numbers keep their
decimal text, so rounding to cents is done on the value as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A string accepted as a number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
# An ISO calendar date.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def field(v: Column, key: str) -> Column:
    """The value under ``key`` as a variant; SQL NULL when the key is absent."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def is_absent(raw: Column) -> Column:
    return raw.isNull()


def is_json_null(raw: Column) -> Column:
    return F.is_variant_null(raw)


def kind(raw: Column) -> Column:
    """The JSON type of a value: ``STRING``, ``BIGINT``, ``DECIMAL(p,s)``, ``OBJECT<...>``..."""
    return F.schema_of_variant(raw)


def _is_number(raw: Column) -> Column:
    k = kind(raw)
    return k.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | k.startswith("DECIMAL")


def text(raw: Column) -> Column:
    """A JSON string as is; NULL for absent, null or a non-string value."""
    return F.when(kind(raw) == "STRING", F.try_variant_get(raw, "$", "string"))


def text_failed(raw: Column) -> Column:
    """True when a present, non-null value is not a JSON string."""
    return raw.isNotNull() & ~is_json_null(raw) & (kind(raw) != "STRING")


def decimal(raw: Column, scale: int, precision: int = 38) -> Column:
    """A number, or a string holding a plain decimal number, rounded half away from zero."""
    target = f"decimal({precision},{scale})"
    as_text = F.try_variant_get(raw, "$", "string")
    return (
        F.when(_is_number(raw), F.try_variant_get(raw, "$", target))
        .when((kind(raw) == "STRING") & as_text.rlike(PLAIN_DECIMAL), as_text.try_cast(target))
    )


def iso_date(raw: Column) -> Column:
    """A JSON string holding an ISO date (``YYYY-MM-DD``)."""
    as_text = F.try_variant_get(raw, "$", "string")
    return F.when((kind(raw) == "STRING") & as_text.rlike(ISO_DATE), as_text.try_cast("date"))


def failed(raw: Column, value: Column) -> Column:
    """True when a present, non-null value did not cast."""
    return raw.isNotNull() & ~is_json_null(raw) & value.isNull()


def attribute_or_unknown(raw: Column, unknown: str = "unknown") -> Column:
    """A dimension attribute: the string if present, NULL for JSON null, ``unknown`` if the key is absent."""
    return F.when(is_absent(raw), F.lit(unknown)).otherwise(F.try_variant_get(raw, "$", "string"))
