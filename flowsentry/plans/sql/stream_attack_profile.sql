-- Running totals after the whole feed: distinct flows per stored zone and class.
SELECT zone, prediction, count(DISTINCT flow_id) AS flow_count FROM verdicts GROUP BY zone, prediction
