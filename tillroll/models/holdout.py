"""Time-based train/test split that holds out the latest dates for model evaluation."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Holdout:
    """A test period of ``days`` calendar dates starting on ``first_day``."""

    first_day: date
    days: int

    @classmethod
    def latest(cls, df: DataFrame, days: int) -> "Holdout":
        """Return the holdout that ends on the latest ``business_date`` in ``df``."""
        # Fall back to an arbitrary date if the DataFrame is empty.
        (last_day,) = df.selectExpr(
            "coalesce(max(business_date), DATE '2000-01-01')"
        ).first()
        return cls(last_day - timedelta(days=days - 1), days)

    @property
    def start(self) -> str:
        """The first test date as a SQL literal."""
        return f"DATE '{self.first_day}'"

    @property
    def is_test(self) -> str:
        return f"business_date >= {self.start}"

    @property
    def is_training(self) -> str:
        return f"business_date < {self.start}"

    @property
    def age(self) -> str:
        """SQL for the number of days before the test period: 1 for the last training date."""
        return f"datediff({self.start}, business_date)"
