"""Report formatting for job logs."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Row


def format_table(rows: Sequence[Row]) -> str:
    """Format a small number of rows as an aligned text table with a leading newline."""
    return (
        "\n"
        + pd.DataFrame([row.asDict() for row in rows], dtype=object).to_string(
            index=False
        )
        if rows
        else "none"
    )
