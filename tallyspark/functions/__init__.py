"""Column expressions shared by the operators (all Spark built-ins)."""

from tallyspark.functions.dates import month_end, period_label, quarter_label
from tallyspark.functions.money import money, money2, eq_null_safe

__all__ = ["month_end", "period_label", "quarter_label", "money", "money2", "eq_null_safe"]
