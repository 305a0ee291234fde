"""Import order history from relational tables, converted to the API's nested record format."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.operators.nested import with_ingest_date
from tierflow.sources.files import generate_unique_name
from tierflow.sources.load_log import LoadReport
from tierflow.sources.tables import Table


def nest_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Nest ``lines`` under their ``orders``, joined on ``id``, to produce one record per order in the API format.

    ``lines`` must have ``id``, ``productId`` and ``quantity``. Lines are partially aggregated within each task, so
    even a very large order is shuffled as only a few partial lists.
    """
    products = F.sort_array(F.collect_list(F.struct("productId", "quantity")))
    return orders.join(
        lines.groupBy("id").agg(products.alias("products")), "id", "left"
    )


def import_orders(
    records: DataFrame, bronze: Table, landing_zone: str, run_date: date
) -> LoadReport:
    """Write ``records`` to the landing zone as API-style JSON files, then append those files to ``bronze``."""
    import_path = f"{landing_zone}/_imports/{generate_unique_name()}"
    records.write.json(import_path)
    landed = records.sparkSession.read.schema(records.schema).json(
        import_path, mode="FAILFAST"
    )
    return bronze.append(with_ingest_date(landed, run_date), evolve=True)
