"""Jobs over stored tables.

Each job takes a SparkSession and the folder holding the tables (stored as
``<name>.parquet``: ``trade_records``, ``trade_archive``, ``window_archive``,
``exchange_frames``, ``tracked_pairs``) and returns a DataFrame. Jobs that run
streams or write tables put their output under the shared checkpoint folder
of the session and return what they wrote.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """DuckDB SQL stating what the jobs return, from the ``<job>.sql`` files here.

    The SQL reads the stored tables as views named after them and is what the
    tests compare the Spark jobs with.
    """
    return {path.stem: path.read_text() for path in sorted(_HERE.glob("*.sql"))}
