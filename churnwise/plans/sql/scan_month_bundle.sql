WITH rows_of AS (
  SELECT 'app_log' AS source, substr(ymd, 1, 6) AS m, CAST(party_id AS VARCHAR) AS member FROM app_log
  WHERE try_strptime(ymd, '%Y%m%d') IS NOT NULL AND length(ymd) = 8
  UNION ALL
  SELECT 'member_days', substr(CAST(dt AS VARCHAR), 1, 6), CAST(party_id AS VARCHAR) FROM member_days
  UNION ALL
  SELECT 'goal_missions', substr(p_event_apl_dte, 1, 6), nullif(party_id, '#') FROM goal_missions
  WHERE try_strptime(p_event_apl_dte, '%Y%m%d') IS NOT NULL AND length(p_event_apl_dte) = 8
), months AS (
  SELECT source, m FROM (VALUES ('app_log'), ('member_days'), ('goal_missions')) s(source),
                        (VALUES ('202005'), ('202006'), ('202007'), ('202008')) t(m)
  WHERE source = 'goal_missions' OR m > '202005'
)
SELECT source, strptime(m || '01', '%Y%m%d')::DATE AS month, count(r.source) AS rows, count(DISTINCT member) AS members
FROM months LEFT JOIN rows_of r USING (source, m) GROUP BY source, m
