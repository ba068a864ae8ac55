-- Rows per primary reaction, counting the reaction itself.
SELECT primary_reaction AS adverse_event, COUNT(primary_reaction) AS event_count
FROM drug_event_reports
GROUP BY primary_reaction
ORDER BY event_count DESC, adverse_event ASC NULLS FIRST
