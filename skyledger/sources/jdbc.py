"""Write tables to a relational database. The JDBC driver JAR must be available on the cluster."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

TableSink = Callable[[str, DataFrame], None]

# Truncating preserves indexes and grants; limiting connections keeps the database responsive.
_WRITE_OPTIONS = {"truncate": "true", "numPartitions": "16", "batchsize": "10000"}


def jdbc_sink(
    url: str, schema: str, options: Mapping[str, str] | None = None
) -> TableSink:
    """Return a sink that overwrites ``<schema>.<table>``, creating the table if needed."""

    def overwrite_table(table_name: str, df: DataFrame) -> None:
        properties = {**_WRITE_OPTIONS, **(options or {})}
        df.write.jdbc(
            url, f"{schema}.{table_name}", mode="overwrite", properties=properties
        )

    return overwrite_table
