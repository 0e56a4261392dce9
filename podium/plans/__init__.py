"""The table-to-table jobs.

    ingest   source files -> lake, partitioned by file year (rerun replaces those years)
    load     lake -> warehouse, appending or replacing loaded years
    serving  warehouse -> the four serving tables
    refresh  all three for chosen years, restartable

Each job builds one lazy plan over all requested years and ends in a write;
rows never pass through the driver.
"""
