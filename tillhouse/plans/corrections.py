"""Apply the ledger of manual adjustments."""

from pyspark.sql import DataFrame

from tillhouse.models import corrections, staging
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import CORRECTIONS, STORE_DEPT_KEY, Table, columns_of_type

CORRECTED_SALES = Table(
    "corrected_sales",
    columns_of_type("bigint", *STORE_DEPT_KEY)
    | {"sales_date": "date"}
    | columns_of_type(
        "bigint", "staged_sales", "corrections", "delta_total", "weekly_sales"
    ),
)
UNAPPLIED_CORRECTIONS = Table(
    "unapplied_corrections", CORRECTIONS.columns | {"reason": "string"}
)


def apply_corrections(
    warehouse: Warehouse, raw_sales: DataFrame, ledger: DataFrame
) -> None:
    """Publish the corrected sales, together with the entries that couldn't be applied."""
    corrected = corrections.corrected_sales(staging.stage_sales(raw_sales), ledger)
    with warehouse.transaction() as tx:
        stored = tx.replace(CORRECTED_SALES, corrected)
        tx.replace(
            UNAPPLIED_CORRECTIONS, corrections.find_unapplied_entries(stored, ledger)
        )
