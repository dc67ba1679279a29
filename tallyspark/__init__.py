"""tallyspark: recurring-revenue analytics on Spark DataFrames.

Billing lines become a month-end ledger of annual recurring revenue (ARR); the
ledger becomes bridges that explain every monthly change as a labelled movement;
bridges feed migration attribution, restatement, planning exports and
reconciliation. Every operator is a ``DataFrame -> DataFrame`` function built
from Spark's own relational operators, so Catalyst plans and distributes it.
"""

__version__ = "0.1.0"
