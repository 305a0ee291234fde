"""Reporting of rejected data."""

import logging
from collections.abc import Mapping

from tierflow.errors import DataQualityError

logger = logging.getLogger(__name__)


def report_rejections(
    table_name: str, description: str, counts: Mapping[str, int], strict: bool = False
) -> None:
    """Log a warning with any rejection ``counts`` by reason, or raise ``DataQualityError`` in ``strict`` mode."""
    if not counts:
        return
    message = f"{table_name}: {description}: {dict(counts)}"
    if strict:
        raise DataQualityError(message)
    logger.warning(message)
