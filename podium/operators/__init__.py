"""DataFrame -> DataFrame operators over the standings tables.

Modules group operators by the table they read and the question they answer:

    records     bind raw source records to their file header and type them
    headers     validate and group source file headers
    transforms  generic column operations of the loading jobs
    profile     column profiles and type inference of source files
    serving     the four serving tables
    reports     dashboard and standings reports over the warehouse
    history     per-country and per-year histories (first years, streaks, trends)
    quality     data-quality checks over source, lake and warehouse
    runlog      questions over the run log of the loading flows
    approx      sketch-based estimates for large histories
    names       name normalization and misspelling clusters
    rating      pairwise-comparison strength rating of universities
    labels      the repeatable language label per (year, team)
    prefix      blocked prefix sums over ordered tallies
    quantiles   exact quantiles without gathering a group's values
"""
