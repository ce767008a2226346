"""The jobs: each public function takes ``(spark, root)`` and returns a DataFrame."""

import pathlib

_HERE = pathlib.Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """DuckDB SQL stating the expected result of a job, keyed by job name.

    Each ``<name>.sql`` file beside the jobs (here and in ``streaming``) reads the tables as views named
    after them; tests compare the Spark job with it.
    """
    files = sorted(_HERE.glob("*.sql")) + sorted((_HERE.parent / "streaming").glob("*.sql"))
    return {p.stem: p.read_text() for p in files}
