"""Expressions over host logits, either binary (columns ``logit_0`` and ``logit_1``) or multiclass (an array)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hostweave.functions.sql import present


def logit_margin() -> Column:
    """Return the malicious logit minus the benign logit, or null unless both are finite."""
    return F.expr(f"{present('logit_1')} - {present('logit_0')}")


def probability() -> Column:
    """Return the softmax probability of the malicious class."""
    return 1 / (1 + F.exp(-logit_margin()))


def prediction() -> Column:
    """Return the class with the larger logit. Ties resolve to benign."""
    return (logit_margin() > 0).cast("int")


def log_loss(label_col: str = "y") -> Column:
    """Return the negative log probability of the true class, in a form that is numerically stable for large logits."""
    wrong_class_margin = F.when(F.col(label_col) == 1, -logit_margin()).otherwise(
        logit_margin()
    )
    return F.greatest(wrong_class_margin, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(wrong_class_margin))
    )


def log_sum_exp_sql(logits: str) -> str:
    """Return SQL for the log-sum-exp of an array. Subtracting it from a logit gives the log probability."""
    max_logit = f"double(array_max({logits}))"
    return f"{max_logit} + ln(aggregate({logits}, 0D, (total, logit) -> total + exp(logit - {max_logit})))"


def argmax_sql(logits: str) -> str:
    """Return SQL for the zero-based argmax of an array. Ties resolve to the lowest index."""
    return f"int(array_position({logits}, array_max({logits}))) - 1"
