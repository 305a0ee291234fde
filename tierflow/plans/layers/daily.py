"""Daily pipeline that loads fetched order responses through bronze, silver and gold in one Spark application."""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.errors import TierflowError
from tierflow.functions.orders import UNIT_PRICE
from tierflow.operators.bounded import distinct_values
from tierflow.operators.versions import REPLACE
from tierflow.plans.ingest.bronze import ORDERS, load_bronze
from tierflow.plans.layers.gold import DEVELOPMENT, should_publish, sync_warehouse
from tierflow.plans.layers.incremental import stage_pending
from tierflow.plans.layers.silver import load_pending, silver_table
from tierflow.schemas import BRONZE_ORDERS, GOLD_ORDERS, ORDER_LINE_SCHEMA
from tierflow.sources.load_log import LoadReport
from tierflow.sources.tables import Lake, Table
from tierflow.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

MAX_LAYER_RETRIES = 2


@dataclass(frozen=True)
class RunReport:
    """Load reports and resulting table versions for a run, keyed by table name. Includes skipped tables."""

    loaded: dict[str, LoadReport]
    versions: dict[str, int | None]


def gold_table(lake: Lake) -> Table:
    return lake.table(GOLD_ORDERS, ORDER_LINE_SCHEMA)


def run_daily_pipeline(
    responses: DataFrame,
    lake: Lake,
    run_dates: Collection[date] | None = None,
    environment: str | None = DEVELOPMENT,
    *,
    rerun: bool = False,
    warehouse: Warehouse | None = None,
    unit_price: float = UNIT_PRICE,
    retries: int = MAX_LAYER_RETRIES,
    strict: bool = False,
) -> RunReport:
    """Load the orders for ``run_dates`` (default: all dates in ``responses``) through bronze, silver and gold.

    Each layer reads the upstream layer's committed loads and preserves their ingest date. The load log is the only
    state, so repeating an interrupted call resumes at the first incomplete layer. Dates already in bronze are
    skipped unless ``rerun`` is set, in which case they are overwritten in every layer.

    Gold is written only in production: to ``warehouse`` if given, otherwise to a table in the lake. A rerun
    never duplicates warehouse rows; see :func:`~tierflow.plans.layers.gold.sync_warehouse`.
    """
    bronze = lake.table(BRONZE_ORDERS)
    if run_dates is None:
        run_dates = distinct_values(
            responses.filter(F.col("feed") == ORDERS.name), "run_date", "run dates"
        )

    def run_bronze() -> LoadReport:
        loaded_dates = (
            set()
            if rerun
            else {load.ingest_date for load in bronze.live_folders(run_dates)}
        )
        pending_dates = set(run_dates) - loaded_dates
        if not pending_dates and bronze.version() is not None:
            return LoadReport()
        return load_bronze(
            responses,
            ORDERS,
            bronze,
            lake.landing_zone,
            run_dates=pending_dates,
            mode=REPLACE,
            strict=strict,
        )

    bronze_report = _with_retries(bronze.name, run_bronze, retries)
    downstream = run_downstream_layers(
        lake,
        environment,
        warehouse=warehouse,
        unit_price=unit_price,
        retries=retries,
        strict=strict,
    )
    versions = {
        bronze.name: bronze_report.version or bronze.version(),
        **downstream.versions,
    }
    logger.info("versions after the run: %s", versions)
    return RunReport({bronze.name: bronze_report, **downstream.loaded}, versions)


def run_downstream_layers(
    lake: Lake,
    environment: str | None = DEVELOPMENT,
    *,
    warehouse: Warehouse | None = None,
    unit_price: float = UNIT_PRICE,
    retries: int = MAX_LAYER_RETRIES,
    strict: bool = False,
) -> RunReport:
    """Propagate committed bronze loads to silver and, in production, to gold."""
    bronze = lake.table(BRONZE_ORDERS)
    silver = silver_table(lake)
    gold = warehouse or gold_table(lake)

    def run_silver() -> LoadReport:
        return load_pending(
            lake.source(bronze), silver, unit_price=unit_price, strict=strict
        )

    def run_gold() -> LoadReport:
        if warehouse is not None:
            return sync_warehouse(
                lake.source(silver), warehouse, lake.log, environment
            ).logged
        return lake.log.commit(
            stage_pending(lake.source(silver), gold)
            if should_publish(gold.name, environment)
            else []
        )

    loaders = {silver.name: run_silver, gold.name: run_gold}
    reports = {
        name: _with_retries(name, loader, retries) for name, loader in loaders.items()
    }
    return RunReport(
        reports,
        {name: reports[name].version or lake.log.version(name) for name in loaders},
    )


def _with_retries(
    table_name: str, loader: Callable[[], LoadReport], retries: int
) -> LoadReport:
    for attempt in range(1, retries + 1):
        try:
            return loader()
        except TierflowError:
            raise
        except Exception:
            logger.warning(
                "%s: attempt %d failed; trying again",
                table_name,
                attempt,
                exc_info=True,
            )
    return loader()
