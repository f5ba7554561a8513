"""Column expressions for purchase payment types."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, lit, lower, nullif, trim

PAYPAL = "paypal"


def paypal_units() -> Column:
    """Count the purchases whose payment type is exactly `paypal`."""
    return count_if(col("payment_type") == PAYPAL)


def normalize_payment_type() -> Column:
    """Trim and lowercase the payment type, defaulting to `unknown` if the result is null or empty."""
    return coalesce(nullif(lower(trim("payment_type")), lit("")), lit("unknown"))
