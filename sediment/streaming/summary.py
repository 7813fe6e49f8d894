"""A summary of silver that follows the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sediment.operators.merge import visible
from sediment.streaming.silver import SilverLoad
from sediment.streaming.snapshots import SnapshotTable


def by_birth_decade(people: DataFrame) -> DataFrame:
    """People and salaries by the decade of birth (NULL: birth date unknown)."""
    decade = (F.floor(F.year("birthDate") / 10) * 10).cast("int")
    return people.groupBy(decade.alias("birth_decade")).agg(
        F.count(F.lit(1)).alias("people"), F.count("salary").alias("people_with_salary"),
        F.sum("salary").alias("salary_sum"), F.max("salary").alias("highest_salary"))


class SummarisedSilver(SilverLoad):
    """A silver load that writes its summary anew after every merged batch.

    The summary is taken from the stored state, of which it reads three columns.
    So a replaced or deleted record leaves no trace in it, and a batch that is
    replayed after a crash gives the same figures.
    """

    def __init__(self, spark, change_root: str, silver_root: str, **options):
        super().__init__(spark, change_root, silver_root, **options)
        self.figures = SnapshotTable(spark, f"{silver_root.rstrip('/')}_summary")

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        merged = self.batches_merged
        super()._merge(batch, batch_id)
        if self.batches_merged > merged:
            self.figures.publish(by_birth_decade(visible(self.table.read())).coalesce(1))

    def summary(self) -> DataFrame:
        """The latest summary; without any change it has no rows."""
        stored = self.figures.read()
        return by_birth_decade(self.silver()) if stored is None else stored
