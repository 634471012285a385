"""Brazilian currency text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentscope.functions.text import PLAIN_NUMBER, col_


def brl_digits(c) -> Column:
    """Normalise currency text: drop every ``R$ `` (with its ASCII space), drop
    every ``.`` thousands mark and turn the ``,`` decimal mark into ``.``."""
    t = F.replace(col_(c), F.lit("R$ "), F.lit(""))
    t = F.replace(t, F.lit("."), F.lit(""))
    return F.replace(t, F.lit(","), F.lit("."))


def brl_readable(c) -> Column:
    """True when the text reads as money (``R$ 1.234,56``, ``2400``, ``R$ 0``)."""
    return brl_digits(c).rlike("^" + PLAIN_NUMBER + "$")


def brl_amount(c) -> Column:
    """The amount as a double, null when the text is not readable money.
    ``R$ 1.234,56`` is 1234.56; ``2400.50`` is 240050; ``R$2.400`` is null."""
    d = brl_digits(c)
    return F.when(d.rlike("^" + PLAIN_NUMBER + "$"), d.try_cast("double"))
