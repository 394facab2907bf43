-- running_assessment_count: expected result of the job of the same name, computed from the raw tables.
WITH r AS (SELECT party_id, dt, vtlt_age_eff_dt, dt // 100 AS mm FROM member_days WHERE party_id IS NOT NULL)
SELECT r.party_id, r.dt,
       CAST((SELECT count(DISTINCT x.vtlt_age_eff_dt) FROM r x
             WHERE x.party_id = r.party_id AND x.mm = r.mm AND x.dt <= r.dt AND x.vtlt_age_eff_dt <> 99991231) AS INTEGER) AS assessments
FROM r
