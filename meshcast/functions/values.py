"""Measure values as the GeoJSON files print them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional '-', digits, and optionally '.' followed by zeros: a whole number.
# \z is the very end; $ would also match before a final line break.
WHOLE_NUMBER_TEXT = r"^-?[0-9]+([.]0+)?\z"


def measure_value(text: Column) -> Column:
    """The 32-bit integer a value text denotes, else null.

    '21', '21.0' and '-0' are whole numbers; '21.5', '', ' 21', '+5', '1e3',
    'NaN' and numbers outside the 32-bit range are not.  The regex gate comes
    first because a plain cast would trim spaces and accept other forms.
    """
    # Once the pattern holds, the integer part is the text before any '.'.
    return F.when(text.rlike(WHOLE_NUMBER_TEXT), F.substring_index(text, ".", 1).try_cast("int"))
