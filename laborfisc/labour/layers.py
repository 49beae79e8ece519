"""Build gold tables from stored silver tables without reading the sources."""

from pyspark.sql import DataFrame

from laborfisc import codes
from laborfisc.labour import gold
from laborfisc.labour.collect import Scope, SurveyCubeCollector
from laborfisc.sources.cubes import page_cells
from laborfisc.sources.lake import Lake

# Maps each gold table to its upstream silver table.
GOLD_TO_SILVER = {
    "wage_gap_by_state": "survey",
    "wage_gap_by_education": "links",
    "wage_gap_by_sector": "links",
    "occupation_distribution": "links",
    "job_flow_balance": "movements",
}


def has_silver_for(lake: Lake, name: str) -> bool:
    """Return whether the upstream silver table of gold table `name` exists."""
    return lake.silver(GOLD_TO_SILVER[name]).exists()


def gold_from_silver(lake: Lake, name: str, scope: Scope = Scope()) -> DataFrame:
    """Build a gold table from its full silver table. Raise `MissingInputError` if that is missing.

    The female share by education comes from the survey cubes ingested for `scope`, if available.
    """
    silver_df = scope.layers_in(lake).silver(GOLD_TO_SILVER[name]).read()
    if name == "wage_gap_by_education":
        pages = SurveyCubeCollector(lake, scope).landing.read(
            [codes.EDUCATION_CUBE_ID], required=False
        )
        return gold.compute_wage_gap_by_education(silver_df, page_cells(pages))
    builders = {
        "wage_gap_by_state": gold.wage_gap_by_state,
        "wage_gap_by_sector": gold.wage_gap_by_sector,
        "occupation_distribution": gold.occupation_distribution,
        "job_flow_balance": gold.job_flow_balance,
    }
    return builders[name](silver_df)
