-- repair_signup_date: expected result of the job of the same name, computed from the raw tables.
WITH r AS (SELECT party_id, dt, mbr_scrb_dt, dt // 100 AS mm FROM member_days WHERE party_id IS NOT NULL),
g AS (
    SELECT party_id, mm, bool_or(mbr_scrb_dt = 99991231) AS has_sentinel,
           min(CASE WHEN mbr_scrb_dt <> 99991231 THEN mbr_scrb_dt END) AS earliest,
           count(DISTINCT CASE WHEN mbr_scrb_dt <> 99991231 THEN mbr_scrb_dt END) AS n_valid
    FROM r GROUP BY party_id, mm
)
SELECT r.party_id, r.dt,
       CAST(strptime(CAST(CASE WHEN g.has_sentinel THEN g.earliest ELSE r.mbr_scrb_dt END AS VARCHAR), '%Y%m%d') AS DATE) AS signup
FROM r JOIN g ON g.party_id = r.party_id AND g.mm = r.mm
WHERE NOT g.has_sentinel OR g.n_valid >= 2
