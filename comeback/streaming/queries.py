"""Backfills that replay a data directory's table through a streaming job and return its state.

An interrupted backfill resumes when it is called again with the same ``output_dir``. To stream from
a live directory instead, pass a source from :mod:`comeback.streaming.feeds` to the job's ``start``
or ``catch_up``, or use ``comeback stream`` on the command line.
"""

from pyspark.sql import DataFrame, SparkSession

from comeback.cleaning.inputs import materialize_cleaned_lines
from comeback.settings import CUTOFFS
from comeback.sources.files import list_commits
from comeback.sources.scratch import resolve_state_folder
from comeback.streaming import aggregates
from comeback.streaming.ingest import ExportLoader
from comeback.streaming.job import StreamJob
from comeback.streaming.lines import CleanedLines, LatestLineVersions
