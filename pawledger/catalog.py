"""Registry of built-in queries: every public function in the ``queries`` modules, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pawledger.plans.bronze import queries as bronze
from pawledger.plans.export import queries as export
from pawledger.plans.gold import queries as gold
from pawledger.plans.history import queries as history
from pawledger.plans.identity import queries as identity
from pawledger.plans.landing import queries as landing
from pawledger.plans.models import queries as models
from pawledger.plans.quality import queries as quality
from pawledger.plans.silver import queries as silver
from pawledger.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        export,
        landing,
        bronze,
        streaming,
        silver,
        quality,
        history,
        gold,
        identity,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
