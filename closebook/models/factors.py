"""Principal component factors that explain the most variance in daily returns across tickers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from closebook.operators.profiles import ReturnProfiles

_SCHEMA = pa.schema(
    {
        "factor_no": pa.int32(),
        "trade_date": pa.date32(),
        "weight": pa.float64(),
        "variance_share": pa.float64(),
    }
)


def compute_return_factors(profiles: ReturnProfiles, n_factors: int = 5) -> DataFrame:
    """Return the leading principal components of the profiles, with one ``weight`` per factor and trading day.

    Executors aggregate the days-by-days second-moment matrix over all tickers. Only this matrix is decomposed,
    and its size is independent of the ticker count. Each factor's largest-magnitude weight is made positive.
    """
    rows = []
    if profiles.count:
        n_days = len(profiles.days)
        moments = (
            profiles.total(lambda batch: batch.T @ batch, (n_days, n_days))
            / profiles.count
        )
        eigenvalues, eigenvectors = np.linalg.eigh(moments)
        for factor_no in range(1, min(n_factors, n_days) + 1):
            eigenvector, variance_share = eigenvectors[:, -factor_no], max(
                eigenvalues[-factor_no], 0.0
            )
            weights = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
            rows += [
                (factor_no, day, weight, variance_share)
                for day, weight in zip(profiles.days, weights)
            ]
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    return profiles.rows.sparkSession.createDataFrame(table)
