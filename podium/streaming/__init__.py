"""Incremental ingest with Structured Streaming.

Landed standings files arrive as records carrying their file id, file year,
header and publication time (what reading a newly landed CSV file yields).
Three streaming jobs consume them:

    ingest  appends typed records to a lake through Spark's exactly-once file
            sink, and quarantined records to a second one;
    teams   keeps a teams-per-year table current, upserting the counts of
            the years each micro-batch touched;
    editions  keeps a lake equal to each year's newest file, replacing the
            records of the file that it corrects.

All keep their progress in a checkpoint folder on shared storage; a restart
resumes after the last committed micro-batch, so no record is lost or
counted twice.
"""

from podium.streaming.editions import start_corrected_ingest
from podium.streaming.ingest import start_ingest, start_quarantine
from podium.streaming.teams import read_teams, start_teams_per_year

__all__ = ["read_teams", "start_corrected_ingest", "start_ingest", "start_quarantine", "start_teams_per_year"]
