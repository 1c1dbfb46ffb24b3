"""Amount column expressions.

The feed sends amounts as text such as ``12.30``, ``12.3`` or ``12``. Only a
plain decimal number is accepted: optional minus, digits, and an optional dot
followed by digits. Commas, ``N/A`` and empty text are rejected rather than
guessed at.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"

AMOUNT_TYPE = "decimal(15,2)"


def parse_amount(col: Column) -> Column:
    """``decimal(15,2)`` of a plain decimal text, a third decimal rounded half up.

    Null when the text is null, not a plain decimal, or too large for the type.
    """
    return F.when(col.rlike(_PLAIN_DECIMAL), col.try_cast(AMOUNT_TYPE))
