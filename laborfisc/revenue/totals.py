"""Revenue totals for reports, computed from the stored star schema or directly from the source."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from laborfisc.codes import TAXES
from laborfisc.revenue import staging, star
from laborfisc.sources.lake import Lake
from laborfisc.sources.tables import read_source


@dataclass(frozen=True)
class RevenueTotals:
    """Revenue for `years`, from the star schema in `lake_dir` if set, otherwise from the source.

    Results include `valor`, the tax and the requested columns, but may have a finer grain.
    """

    spark: SparkSession
    source_dir: str
    lake_dir: str | None
    years: Sequence[int]

    def each_tax(self, *group_cols: str, taxes: Sequence[str] = TAXES) -> DataFrame:
        """Return totals broken down by tax."""
        return self._summed(group_cols, taxes, pooled=())

    def all_taxes(self, *group_cols: str, apart: Sequence[str] = ()) -> DataFrame:
        """Return totals for all taxes, breaking out those in `apart`; the rest may be combined."""
        return self._summed(
            group_cols, apart, [tax for tax in TAXES if tax not in apart]
        )

    def _summed(
        self, group_cols: Sequence[str], taxes: Sequence[str], pooled: Sequence[str]
    ) -> DataFrame:
        selected_taxes = staging.validate_taxes([*taxes, *pooled])
        if self.lake_dir:
            totals = star.monthly_totals(
                star.load(Lake(self.spark, self.lake_dir)), self.years
            )
            return totals.filter(totals.bk_tributo.isin(selected_taxes))
        returns = staging.read_returns(self.spark, self.source_dir, self.years)
        totals = staging.tax_totals(
            returns, [key for key in group_cols if key != "regiao"], taxes, pooled
        )
        if "regiao" not in group_cols:
            return totals
        state_directory = read_source(self.spark, self.source_dir, "state_directory")
        return staging.with_states(totals, state_directory)
