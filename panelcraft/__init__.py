"""Panel analytics on Spark.

Jobs that assemble, clean, profile and summarise panel-survey data: a base
sample joined to response blocks and sampling attributes on the composite key
(PanelistId, ProjectId), cross-tabulations of its measures, question and tag
exports, response documents, labelled sparse rows for regression, and the
response feed as a stream.  Every job is a DataFrame plan; sources and sinks
cover CSV exports, JDBC databases, document collections and LIBSVM text.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
