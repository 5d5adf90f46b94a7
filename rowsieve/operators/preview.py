"""Preview datasets before they are written."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsieve.frames import union_all


def preview(
    datasets: Mapping[str, DataFrame], order_by: str, n_rows: int = 20
) -> DataFrame:
    """Return each dataset's first rows by `order_by`, with `dataset`, `position` and `total_rows`.

    Each task keeps only its local top `n_rows`, which avoids a full sort or shuffle.
    """
    top_rows_df = union_all(
        df.orderBy(order_by)
        .limit(n_rows)
        .withColumns(
            {"dataset": F.lit(name), "total_rows": df.agg(F.count("*")).scalar()}
        )
        for name, df in datasets.items()
    )
    dataset_window = Window.partitionBy("dataset").orderBy(order_by)
    return top_rows_df.withColumn("position", F.row_number().over(dataset_window))
