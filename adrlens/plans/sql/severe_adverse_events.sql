-- Severe reports per primary reaction.
SELECT primary_reaction AS adverse_event, COUNT(report_id) AS num_severe_events
FROM drug_event_reports
WHERE serious = 'Yes'
GROUP BY primary_reaction
ORDER BY num_severe_events DESC, adverse_event ASC NULLS FIRST
