"""End-to-end jobs over a data folder.

Every public function here takes ``(spark, data_dir)``, reads the tables it
needs from ``data_dir`` and returns the job's result as a DataFrame. Jobs
that write files put them in a fresh folder below ``spark.checkpoint.dir``
and return what they wrote, read back. Figures a job reports along the way
(corpus sizes, wall-clock times, malformed lines) are logged on the
``leafmill`` logger and kept, per job, in :func:`reports`.
"""


def reports() -> dict[str, dict]:
    """The figures reported by the latest run of each job in this process."""
    from leafmill.plans._common import REPORTS

    return {job: dict(figures) for job, figures in REPORTS.items()}
