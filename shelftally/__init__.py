"""Purchase and stock analytics for a global retailer, built on Apache Spark.

Library-wide conventions:

* Each purchase row is one unit sold, so identical rows are separate sales.
* Strings are compared exactly, and null keys form their own group unless documented otherwise.
* Rankings break ties by the ranked key, ascending with nulls last, so results are deterministic.
* Monetary amounts are summed exactly and rounded once, at the end.
"""

__version__ = "0.1.0"
