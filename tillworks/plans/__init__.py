"""The jobs: functions of a session and a store's folder that wire operators to tables.

A job that changes tables takes an ``output_dir``. Its changes are published there as a new snapshot
that builds on the input, which stays as it is. Name the input folder itself to change it in place,
or leave the argument out for a trial run in the scratch folder. Running a job again with the same
``output_dir`` resumes it and does nothing twice.

The files in ``sql`` state what the jobs of the same names return, in DuckDB's dialect.
"""

from datetime import UTC, date, datetime

# Jobs never read the clock, so that a rerun gives the same result. These stand in for it by default.
AS_OF = date(2026, 1, 1)
LOADED_AT = datetime(2026, 1, 1, tzinfo=UTC)

SEED = 1
