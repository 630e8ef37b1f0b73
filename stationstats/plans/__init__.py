"""End-to-end jobs and the named queries built from the operators.

``jobs`` holds the file-to-report and lines-to-table jobs and the command
line; ``feed_queries``, ``line_queries`` and ``summary_queries`` hold one
function per named query, each taking the session and the folder that holds
the tables, with the DuckDB statement of its result beside it.
"""
