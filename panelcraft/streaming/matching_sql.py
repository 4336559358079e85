"""The SQL statement of what pairing submissions with documents finds in the end."""

DOCUMENT_MATCHES_SQL = """
SELECT DISTINCT d._id.oid AS document_id, r.PanelistId, r.ProjectId, r.Block, r.SubmittedAt, d.meta.received AS received
FROM response_docs d JOIN responses r
  ON d.PanelistId = r.PanelistId AND d.ProjectId = r.ProjectId AND d.Block = r.Block
 AND abs(epoch_us(d.meta.received) - epoch_us(r.SubmittedAt)) <= 90 * 86400000000
"""
