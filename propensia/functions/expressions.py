"""Reusable column expressions: safe ratios, hashed orders, numeric casts."""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import BooleanType, DecimalType, NumericType


def col(name: str) -> Column:
    """Reference a column whose name may hold dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def ratio_or_zero(num: Column, den: Column) -> Column:
    """``num / den`` as double, 0 when the denominator is 0 or NULL."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def hashed_key(id_col: str, seed: int | None = None) -> Column:
    """Lower-case hex md5 of the id's UTF-8 text, optionally salted as ``'<seed>:' || id``.

    md5 is the stable, engine-independent order used for the split, the
    Shapley background and tie-breaking between equal scores.
    """
    text = F.col(id_col) if seed is None else F.concat(F.lit(f"{seed}:"), F.col(id_col))
    return F.md5(text.cast("string"))


def is_numeric_type(data_type) -> bool:
    return isinstance(data_type, (NumericType, BooleanType)) or isinstance(data_type, DecimalType)


def as_double(col: str, data_type) -> Column:
    """A numeric or boolean column as double (true 1, false 0), NaN as NULL."""
    c = F.col(col)
    if isinstance(data_type, BooleanType):
        return c.cast("int").cast("double")
    d = c.cast("double")
    return F.when(~F.isnan(d), d)
