WITH days AS (
  SELECT party_id, dt,
         max(CASE WHEN fcip_yn = 'Y' OR ip_insr_cd = 'Y' THEN 'Y' WHEN fcip_yn = 'N' AND ip_insr_cd = 'N' THEN 'N' END) AS insured,
         max(nullif(push_alarm_yn, '#')) AS push_alarm,
         max(nullif(cur_mbrsh_rwrd_st_cd, '#')) AS tier
  FROM member_days WHERE party_id IS NOT NULL GROUP BY ALL
), carried AS (
  SELECT party_id, strptime(CAST(dt AS VARCHAR), '%Y%m%d')::DATE AS day,
         last_value(insured IGNORE NULLS) OVER w AS insured,
         last_value(push_alarm IGNORE NULLS) OVER w AS push_alarm,
         last_value(tier IGNORE NULLS) OVER w AS tier
  FROM days WINDOW w AS (PARTITION BY party_id ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), marked AS (
  SELECT *, coalesce(concat_ws('|', coalesce(insured, '?'), coalesce(push_alarm, '?'), coalesce(tier, '?'))
         = lag(concat_ws('|', coalesce(insured, '?'), coalesce(push_alarm, '?'), coalesce(tier, '?')))
           OVER (PARTITION BY party_id ORDER BY day), false) AS same
  FROM carried
)
SELECT party_id, day AS valid_from, (lead(day) OVER (PARTITION BY party_id ORDER BY day) - INTERVAL 1 DAY)::DATE AS valid_to,
       insured, push_alarm, tier
FROM marked WHERE NOT same
