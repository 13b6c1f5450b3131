SELECT event_type, count(*) AS events, 100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS pct
FROM shop_events GROUP BY event_type ORDER BY events DESC, event_type NULLS FIRST
