-- health_age_gap: expected result of the job of the same name, computed from the raw tables.
SELECT party_id, dt, age,
       CASE WHEN vtlt_age = 'NOT_ENOUGH_DATA' THEN 0 ELSE CAST(vtlt_age AS INTEGER) END AS health_age,
       CASE WHEN vtlt_age = 'NOT_ENOUGH_DATA' THEN 0 ELSE CAST(vtlt_age AS INTEGER) END - age AS age_gap
FROM member_days WHERE age IS NOT NULL AND vtlt_age IS NOT NULL
