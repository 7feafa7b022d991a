"""Load the daily batch's deployment configuration from a TOML file.

    base = "s3a://example-bucket/sales"     # and any other attribute of `DailyBatch`

    [layout]                                # optional: any path of `Layout`
    dump = "incoming/day{suffix}"

    [warehouse]                             # optional: a lake `path`, or a database
    url = "jdbc:mysql://db.example.com/sales"
    table = "final_sales"
    properties = { user = "loader" }
    password_variable = "WAREHOUSE_PASSWORD"

The password is read from the named environment variable rather than stored in the file. If
`[warehouse]` is omitted, the session's `spark.tillbook.warehouse.*` settings may specify a database.
"""

import os
import tomllib
from pathlib import Path

from pyspark.sql import SparkSession

from tillbook.plans.layout import Layout
from tillbook.plans.stages import DailyBatch
from tillbook.sources.jdbc import JdbcWarehouse, get_configured_warehouse
from tillbook.sources.warehouse import Warehouse, open_lake_warehouse


def load_settings(
    spark: SparkSession, settings_path: str | Path
) -> tuple[DailyBatch, Warehouse]:
    """Build the batch and warehouse from a settings file. Unknown keys raise an error."""
    settings = tomllib.loads(Path(settings_path).read_text(encoding="utf-8"))
    layout = Layout(**settings.pop("layout", {}))
    warehouse_config = settings.pop("warehouse", {})
    batch = DailyBatch(spark, layout=layout, **settings)
    if not warehouse_config and (jdbc_warehouse := get_configured_warehouse(spark)):
        return batch, jdbc_warehouse
    if "url" not in warehouse_config:
        return batch, open_lake_warehouse(
            spark, **{"path": batch.path("warehouse"), **warehouse_config}
        )
    if password_env_var := warehouse_config.pop("password_variable", None):
        warehouse_config.setdefault("properties", {})["password"] = os.environ[
            password_env_var
        ]
    return batch, JdbcWarehouse(spark, **warehouse_config)
