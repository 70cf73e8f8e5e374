"""Built-in reports, each a function of a SparkSession and a directory of the standard tables.

Job reports run the job on historical data, write to a scratch directory and return the output.
"""

from datetime import date, datetime

# Default business date and run timestamp for reports.
AS_OF = date(2026, 6, 30)
RUN_TIME = datetime(2026, 7, 1)
# Cutoff timestamp of the baseline run in reports that compare two runs.
CUTOFF = datetime(2026, 6, 1)
