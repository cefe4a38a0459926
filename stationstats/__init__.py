"""Spark jobs for daily weather-station readings.

Delivered lines are classified (malformed, other element, missing, kept),
each file line is counted once, and mean minimum and maximum temperatures
are computed per station, per station and year, and as year-ordered series,
with reports, mergeable summaries, quality checks and a streaming job
around them. See :mod:`stationstats.queries` for every query.
"""
