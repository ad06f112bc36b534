-- The exported rows and the distinct changes. The order of an exported row is null.
SELECT *, false AS deleted FROM objections
UNION ALL BY NAME
SELECT DISTINCT * FROM objection_changes
