-- clean_missions: expected result of the job of the same name, computed from the raw tables.
WITH missions_nulled AS (
    SELECT nullif(party_id, '#') AS party_id, nullif(p_event_apl_dte, '#') AS p_event_apl_dte,
           nullif(points_value, '#') AS points_value, nullif(points_effective_dte, '#') AS points_effective_dte
    FROM goal_missions
), clean_missions AS (
    SELECT CAST(party_id AS BIGINT) AS party_id,
           CAST(strptime(p_event_apl_dte, '%Y%m%d') AS DATE) AS applied,
           CAST(strptime(points_effective_dte, '%Y%m%d') AS DATE) AS effective,
           CAST(points_value AS DOUBLE) AS points
    FROM missions_nulled
    WHERE party_id IS NOT NULL AND p_event_apl_dte IS NOT NULL AND points_value IS NOT NULL AND points_effective_dte IS NOT NULL
), lagged AS (
    SELECT *, CAST(date_diff('day', effective, applied) AS INTEGER) AS lag_days FROM clean_missions
)
SELECT party_id, applied, effective, points FROM clean_missions
